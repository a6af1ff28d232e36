"""Contact-record cleaning: dates, names, phones, plates, e-mails and free-text notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import text
from tidewater.functions.dates import day_range, parse_iso_day
from tidewater.operators.aggregates import word_counts
from tidewater.operators.relational import pair_by_rank
from tidewater.operators.windows import global_row_number
from tidewater.session import prepare, read_table


def _contacts(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "person_contacts")


def initial_letter_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all notes starting with a Latin or Cyrillic vowel, against the rest."""
    vowel, other = text.vowel_initial_counts("note")
    notes = _contacts(spark, tables_dir).where(F.col("note").isNotNull())
    return notes.agg(
        F.coalesce(F.sum(vowel), F.lit(0)).cast("bigint").alias("vowel_words"),
        F.coalesce(F.sum(other), F.lit(0)).cast("bigint").alias("other_words"),
    )


def birth_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, month and day integers of ``birth_date`` split on '-', no calendar check."""
    parts = F.split(F.col("birth_date"), "-", 3)
    return _contacts(spark, tables_dir).select(
        "contact_id",
        text.digits_int(F.get(parts, 0)).alias("year"),
        text.digits_int(F.get(parts, 1)).alias("month"),
        text.digits_int(F.get(parts, 2)).alias("day"),
    )


def honorific_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The title between the comma and the full stop of ``Surname, Title. Given``."""
    return _contacts(spark, tables_dir).select("contact_id", text.honorific("full_name").alias("title"))


def birth_date_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether ``birth_date`` is a real ``yyyy-M-d`` date, and that date."""
    parsed = parse_iso_day("birth_date")
    return _contacts(spark, tables_dir).select(
        "contact_id", parsed.isNotNull().alias("valid"), parsed.alias("parsed")
    )


def stay_days_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of each stay period, inclusive; empty for invalid or reversed periods."""
    return _contacts(spark, tables_dir).select(
        "contact_id", day_range(parse_iso_day("period_start"), parse_iso_day("period_end")).alias("days")
    )


def plate_validation(spark: SparkSession, tables_dir: str, letters: str = text.PLATE_LETTERS) -> DataFrame:
    """Valid registration plates split into number and region."""
    valid, number, region = text.plate_parts("car_plate", letters)
    return _contacts(spark, tables_dir).select(
        "contact_id", "car_plate", valid.alias("valid"), number.alias("number"), region.alias("region")
    )


def phone_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Russian mobile numbers as ``+7-xxx-xxx-xx-xx``; others invalid."""
    valid, normalized = text.normalized_phone("phone")
    return _contacts(spark, tables_dir).select("contact_id", "phone", valid.alias("valid"), normalized.alias("normalized"))


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses per domain (first two labels after '@'); unmatched as NULL."""
    emails = _contacts(spark, tables_dir).where(F.col("email").isNotNull())
    return emails.groupBy(text.email_domain("email").alias("domain")).agg(F.count(F.lit(1)).alias("addresses"))


def collapse_repeat_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with consecutive repeated words collapsed to their first spelling."""
    return _contacts(spark, tables_dir).select("contact_id", text.collapse_repeats("note").alias("note"))


def note_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map-reduce word count of the notes: split on single spaces, case-sensitive."""
    return word_counts(_contacts(spark, tables_dir).where(F.col("note").isNotNull()), "note")


def impute_age_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing ages flagged and filled with the mean age of the same title.

    The group means are one row per distinct title; rows without a title or without
    a known age in their group are kept unfilled."""
    people = _contacts(spark, tables_dir).select("contact_id", "age", text.honorific("full_name").alias("title"))
    means = people.where(F.col("title").isNotNull()).groupBy("title").agg(F.avg("age").alias("_mean"))
    out = people.join(means, "title", "left")
    return out.select(
        "contact_id",
        "title",
        F.col("age").isNull().cast("int").alias("age_missing"),
        F.coalesce(F.col("age"), F.col("_mean")).alias("age_filled"),
    )


def name_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every second contact paired with one of the others by the alphabetical position of
    their names; the last of an odd number of contacts stays out."""
    people = _contacts(spark, tables_dir).select("contact_id", "full_name")
    n = people.count()
    numbered = global_row_number(people, "contact_id", "number").where(F.col("number") <= n - n % 2)
    # The id makes equal names distinct, which positions need.
    first, second = (
        numbered.where(F.col("number") % 2 == odd).select(F.struct("full_name", "contact_id").alias("person")) for odd in (1, 0)
    )
    pairs = pair_by_rank(first, second, "person", "person")
    return pairs.select(
        F.col("pos").alias("position"), F.col("left_person.full_name").alias("first_name"), F.col("right_person.full_name").alias("second_name")
    )


# Reference SQL (DuckDB).
HONORIFIC_SQL = """
SELECT contact_id,
       CASE WHEN regexp_matches(full_name, '^[^,]*,[^.]*\\.') THEN regexp_extract(full_name, '^[^,]*,([^.]*)\\.', 1) END
       AS title
FROM person_contacts
"""

BIRTH_DATE_PARTS_SQL = """
WITH p AS (SELECT contact_id, birth_date, strpos(birth_date, '-') AS i1 FROM person_contacts),
q AS (SELECT *, CASE WHEN i1 > 0 THEN substr(birth_date, i1 + 1) END AS rest1 FROM p),
r AS (SELECT *, CASE WHEN i1 > 0 THEN substr(birth_date, 1, i1 - 1) ELSE birth_date END AS p1,
             CASE WHEN strpos(rest1, '-') > 0 THEN substr(rest1, 1, strpos(rest1, '-') - 1) ELSE rest1 END AS p2,
             CASE WHEN strpos(rest1, '-') > 0 THEN substr(rest1, strpos(rest1, '-') + 1) END AS p3 FROM q)
SELECT contact_id,
       CASE WHEN regexp_full_match(p1, '[0-9]+') THEN TRY_CAST(p1 AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(p2, '[0-9]+') THEN TRY_CAST(p2 AS INTEGER) END AS month,
       CASE WHEN regexp_full_match(p3, '[0-9]+') THEN TRY_CAST(p3 AS INTEGER) END AS day
FROM r
"""

BIRTH_DATE_VALID_SQL = """
WITH p AS (SELECT contact_id,
  CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS parsed FROM person_contacts)
SELECT contact_id, parsed IS NOT NULL AS valid, parsed FROM p
"""

STAY_DAYS_SQL = """
WITH p AS (SELECT contact_id,
  CASE WHEN regexp_full_match(period_start, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(period_start, '%Y-%m-%d')::DATE END AS s,
  CASE WHEN regexp_full_match(period_end, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN try_strptime(period_end, '%Y-%m-%d')::DATE END AS e FROM person_contacts)
SELECT contact_id,
  CASE WHEN s IS NOT NULL AND e IS NOT NULL AND s <= e
       THEN list_transform(generate_series(s, e, INTERVAL 1 DAY), lambda x: x::DATE)
       ELSE []::DATE[] END AS days
FROM p
"""

PLATE_SQL = """
SELECT contact_id, car_plate, v AS valid,
       CASE WHEN v THEN substr(car_plate, 1, 6) END AS number,
       CASE WHEN v THEN substr(car_plate, 7) END AS region
FROM (SELECT *, coalesce(regexp_full_match(car_plate,
  '[АВЕЛМНОРСТХУABEKMHOPCTXD][0-9]{3}[АВЕЛМНОРСТХУABEKMHOPCTXD]{2}[0-9]{2,3}'), false) AS v FROM person_contacts)
"""

PHONE_SQL = """
WITH p AS (SELECT contact_id, phone,
  regexp_extract(phone, '^(\\+7|8|7)[ (]([0-9]{3})(\\) |\\)| )([0-9]{3})[- ]?([0-9]{2})[- ]?([0-9]{2})',
                 ['a', 'b', 'c', 'd', 'e', 'f']) AS m,
  coalesce(regexp_matches(phone, '^(\\+7|8|7)[ (]([0-9]{3})(\\) |\\)| )([0-9]{3})[- ]?([0-9]{2})[- ]?([0-9]{2})'), false)
  AS valid FROM person_contacts)
SELECT contact_id, phone, valid,
       CASE WHEN valid THEN '+7-' || m.b || '-' || m.d || '-' || m.e || '-' || m.f END AS normalized
FROM p
"""

NAME_PAIRS_SQL = """
WITH n AS (SELECT contact_id, full_name, row_number() OVER (ORDER BY contact_id) AS k, count(*) OVER () AS total
           FROM person_contacts),
p AS (SELECT k % 2 AS side, full_name, row_number() OVER (PARTITION BY k % 2 ORDER BY full_name, contact_id) AS position
      FROM n WHERE k <= total - total % 2)
SELECT a.position, a.full_name AS first_name, b.full_name AS second_name
FROM p a JOIN p b ON a.position = b.position AND a.side = 1 AND b.side = 0
"""

NOTE_WORD_COUNTS_SQL = """
WITH t AS (SELECT unnest(string_split(note, ' ')) AS token FROM person_contacts WHERE note IS NOT NULL)
SELECT token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY token
"""

IMPUTE_AGE_SQL = f"""
WITH t AS (SELECT p.contact_id, p.age, h.title FROM person_contacts p JOIN ({HONORIFIC_SQL}) h USING (contact_id)),
m AS (SELECT title, avg(age) AS mean_age FROM t WHERE title IS NOT NULL GROUP BY title)
SELECT contact_id, t.title, CAST(age IS NULL AS INTEGER) AS age_missing, coalesce(age, m.mean_age) AS age_filled
FROM t LEFT JOIN m ON t.title = m.title
"""
