"""Column helpers for text and dates against plain-Python versions on hand-made rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from tidewater.functions import dates, text

WORD = re.compile(r"[^\W]+", re.UNICODE)


def _col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def _py_words(s):
    return re.findall(r"[\w]+", s)


def test_acronyms(spark):
    titles = ["Near Field Communication (1994)", "", "...", "the_rest of it", "Ёлка и ель", "ß start", "  a  b  "]
    got = [r[0] for r in _col(spark, titles).select(text.acronym("v")).collect()]
    want = ["".join(w[0] for w in _py_words(t)).upper() for t in titles]
    assert got == want
    assert got[0] == "NFC1"


def test_vowel_initials(spark):
    notes = ["Apple orange Яблоко ёж 1st _x", "", "Yes yes no", "ИВА и ива"]
    vowel, other = text.vowel_initial_counts("v")
    got = [tuple(r) for r in _col(spark, notes).select(vowel, other).collect()]
    vowels = set("АУОЫЭЯЮЁИЕ" + "AEIOUY")
    want = []
    for n in notes:
        ws = _py_words(n)
        v = sum(1 for w in ws if w[0].upper() in vowels)
        want.append((v, len(ws) - v))
    assert got == want


def test_collapse_repeats(spark):
    cases = {
        "the the theory": "the theory",
        "the theory": "the theory",
        "Дом дом  ДОМ стоит": "Дом стоит",
        "a a, a": "a, a",
        "word\tword\nword end": "word end",
        "no repeats here": "no repeats here",
    }
    df = _col(spark, list(cases) + [None])
    got = [r[0] for r in df.select(text.collapse_repeats("v")).collect()]
    assert got == list(cases.values()) + [None]


def test_email_domains(spark):
    emails = ["a@mail.north.test", "b@inbox.corp-east.test", "NOAT.example.com", "c@UPPER.Case.test", "x@y", "d@почта.рф"]
    got = [r[0] for r in _col(spark, emails).select(text.email_domain("v")).collect()]
    want = []
    for e in emails:
        m = re.search(r"@(\w+\.\w+)", e)
        want.append(m.group(1) if m else None)
    assert got == want


def test_phones(spark):
    phones = {
        "+7(912) 345-67-89": "+7-912-345-67-89",
        "+7 (912) 345-67-89": None,
        "8 912 345 67 89": "+7-912-345-67-89",
        "7(912)3456789 ext. 12": "+7-912-345-67-89",
        "+7 912 345-67-89": "+7-912-345-67-89",
        "+1 (212) 555-01-99": None,
        "8912345": None,
        "": None,
    }
    valid, normalized = text.normalized_phone("v")
    rows = _col(spark, list(phones) + [None]).select(valid, normalized).collect()
    assert [r[1] for r in rows] == list(phones.values()) + [None]
    assert [r[0] for r in rows] == [v is not None for v in phones.values()] + [False]


def test_plates(spark):
    plates = {"А123ВС77": ("А123ВС", "77"), "A123BC777": ("A123BC", "777"), "К123ВС77": None,
              "а123вс77": None, "А123ВС7": None, "А 123ВС77": None, "А123ВС7777": None, "D123XD99": ("D123XD", "99")}
    valid, number, region = text.plate_parts("v")
    rows = _col(spark, list(plates) + [None]).select(valid, number, region).collect()
    for (plate, want), r in zip(plates.items(), rows):
        assert r[0] == (want is not None), plate
        assert (r[1], r[2]) == (want or (None, None)), plate
    assert rows[-1][0] is False


def test_honorific_and_digits(spark):
    names = ["Braund, Mr. Owen", "Heikkinen, Miss. Laina", "NoComma Mr. X", "Comma, no stop", "A, B. C, D. E"]
    got = [r[0] for r in _col(spark, names).select(text.honorific("v")).collect()]
    assert got == [" Mr", " Miss", None, None, " B"]
    parts = _col(spark, ["1987-02-30", "2021", "05.03.1987", "", "1-2-3-4", "99999999999-1-1", None])
    p = F.split(F.col("v"), "-", 3)
    rows = [tuple(r) for r in parts.select(*[text.digits_int(F.get(p, i)) for i in range(3)]).collect()]
    assert rows == [(1987, 2, 30), (2021, None, None), (None, None, None), (None, None, None), (1, 2, None),
                    (None, 1, 1), (None, None, None)]


def test_iso_days_and_ranges(spark):
    values = ["1987-3-5", "1987-02-30", "2021", "05.03.1987", "", "1987-03-05 ", "2020-02-29", None]
    got = [r[0] for r in _col(spark, values).select(dates.parse_iso_day("v")).collect()]
    assert got == [dt.date(1987, 3, 5), None, None, None, None, None, dt.date(2020, 2, 29), None]
    df = spark.createDataFrame(
        [("2024-1-30", "2024-2-2"), ("2024-02-02", "2024-01-30"), ("2024-1-9", "2024-1-10"), ("2024-3-3", "2024-3-3"),
         ("bad", "2024-1-1"), (None, "2024-1-1")],
        "s string, e string",
    )
    got = [r[0] for r in df.select(dates.day_range(dates.parse_iso_day("s"), dates.parse_iso_day("e"))).collect()]
    assert got[0] == [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    assert got[1] == [] and got[4] == [] and got[5] == []
    assert got[2] == [dt.date(2024, 1, 9), dt.date(2024, 1, 10)]  # compared as dates, not text
    assert got[3] == [dt.date(2024, 3, 3)]


def test_sales_datetime(spark):
    df = spark.createDataFrame(
        [("1/5/2019", "9:05"), ("01/05/2019", "09:05"), ("2/30/2019", "10:00"), ("13/45/2019", "10:00"),
         ("2019-01-05", "10:00"), ("1/5/2019", "24:00"), ("", ""), (None, "1:00")],
        "d string, t string",
    )
    got = [r[0] for r in df.select(dates.sales_datetime("d", "t")).collect()]
    assert got[:2] == [dt.datetime(2019, 1, 5, 9, 5)] * 2
    assert got[2:] == [None] * 6


def test_year_in_text(spark):
    titles = ["Movie (1995)", "2001: A Space Odyssey (1968)", "No year", "Old (1899)", "19501 x", "Год 2010 (2011)"]
    got = [r[0] for r in _col(spark, titles).select(text.year_in_text("v")).collect()]
    want = []
    for t in titles:
        ys = [y for y in range(1950, 2011) if str(y) in t]
        want.append(str(min(ys)) if ys else "1900")
    assert got == want


def test_keyword_matches(spark):
    heads = ["River market news", "Новый ГОРОД", "nothing", "MARKET market"]
    got = [r[0] for r in _col(spark, heads).select(text.keyword_matches("v", ["river", "market", "город"])).collect()]
    assert got == [["river", "market"], ["город"], [], ["market"]]


def test_utc_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 1, 2, 3, 500000),), (dt.datetime(2024, 3, 1, 1, 2, 3),), (dt.datetime(2024, 3, 1, 1, 2, 3, 123456),)],
        "ts timestamp",
    )
    got = [r[0] for r in df.select(dates.utc_text("ts")).collect()]
    assert got == ["2024-03-01 01:02:03.5", "2024-03-01 01:02:03", "2024-03-01 01:02:03.123456"]
