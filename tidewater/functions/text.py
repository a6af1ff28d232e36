"""Text Column helpers built on JVM regular expressions (no Python per row).

A word is a maximal run of Unicode letters, digits and underscores; Java's ``\\w``
is ASCII-only by default, so the class is spelled out. ``\\z`` anchors the true end
of the value (``$`` would also accept a trailing line break).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHAR = r"[\p{L}\p{N}_]"
WORD = WORD_CHAR + "+"

# Vowels that start a word, Cyrillic then Latin (Y counts as a vowel).
VOWELS = "АУОЫЭЯЮЁИЕ" + "AEIOUY"

# Plate letters: Cyrillic set, then the Latin look-alike set.
PLATE_LETTERS = "АВЕЛМНОРСТХУ" + "ABEKMHOPCTXD"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c) -> Column:
    """Array of the words of the text."""
    return F.regexp_extract_all(_col(c), F.lit(WORD), 0)


def acronym(c) -> Column:
    """First character of each word, upper-cased; '' when there is no word."""
    firsts = F.transform(words(c), lambda w: F.substring(w, 1, 1))
    return F.upper(F.array_join(firsts, ""))


def vowel_initial_counts(c, vowels: str = VOWELS) -> tuple[Column, Column]:
    """(words starting with a vowel, other words) of one text."""
    ws = words(c)
    letters = F.array(*[F.lit(v) for v in vowels])
    vowel = F.size(F.filter(ws, lambda w: F.array_contains(letters, F.upper(F.substring(w, 1, 1)))))
    return vowel, F.size(ws) - vowel


def collapse_repeats(c) -> Column:
    """Drop consecutive case-insensitive repeats of a whole word, keeping the first
    spelling; the whitespace before each dropped repeat goes with it."""
    pattern = rf"(?iuU)(?<!{WORD_CHAR})({WORD})(?:\s+\1(?!{WORD_CHAR}))+"
    return F.regexp_replace(_col(c), F.lit(pattern), F.lit("$1"))


def email_domain(c) -> Column:
    """First two labels after an '@' (word run, '.', word run); NULL without a match."""
    d = F.regexp_extract(_col(c), rf"@({WORD}\.{WORD})", 1)
    return F.when(d != "", d)


PHONE_PATTERN = r"^(?:\+7|8|7)[ (]([0-9]{3})(?:\) |\)| )([0-9]{3})[- ]?([0-9]{2})[- ]?([0-9]{2})"


def normalized_phone(c) -> tuple[Column, Column]:
    """(valid, '+7-xxx-xxx-xx-xx') for a Russian mobile number at the start of the text."""
    c = _col(c)
    valid = F.coalesce(c.rlike(PHONE_PATTERN), F.lit(False))
    parts = [F.regexp_extract(c, PHONE_PATTERN, i) for i in range(1, 5)]
    return valid, F.when(valid, F.concat_ws("-", F.lit("+7"), *parts))


def plate_parts(c, letters: str = PLATE_LETTERS) -> tuple[Column, Column, Column]:
    """(valid, number, region): a letter, 3 digits, 2 letters, 2-3 digit region."""
    c = _col(c)
    cls = "[" + letters + "]"
    pattern = rf"^{cls}[0-9]{{3}}{cls}{{2}}[0-9]{{2,3}}\z"
    valid = F.coalesce(c.rlike(pattern), F.lit(False))
    return valid, F.when(valid, F.substring(c, 1, 6)), F.when(valid, F.substring(c, 7, 3))


def honorific(c) -> Column:
    """Text between the first ',' and the next '.', leading space kept; else NULL."""
    c = _col(c)
    pattern = r"^[^,]*,([^.]*)\."
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 1))


def year_in_text(c, lo: int = 1950, hi: int = 2010, default: str = "1900") -> Column:
    """The smallest year in ``[lo, hi]`` whose digits occur anywhere in the text."""
    c = _col(c)
    found = F.array_min(F.filter(F.sequence(F.lit(lo), F.lit(hi)), lambda y: F.instr(c, y.cast("string")) > 0))
    return F.coalesce(found.cast("string"), F.lit(default))


def digits_int(c) -> Column:
    """The value as an int when it is one or more ASCII digits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def keyword_matches(c, keywords: list[str]) -> Column:
    """The keywords (lower case) that the lower-cased text contains, in list order."""
    low = F.lower(_col(c))
    found = [F.when(F.instr(low, F.lit(k)) > 0, F.lit(k)) for k in keywords]
    return F.filter(F.array(*found), lambda x: x.isNotNull())
