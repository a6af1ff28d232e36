"""Quality rules: counts over each text, and lines that a host repeats across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import carried, stored

BLANKS = " \t\x0b\f\r"
MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_DOCUMENTS = 20
MIN_LEFT = 0.3

# Words of three-word windows that occur again in the same text. Each window's hash is
# shifted left to make room for its position, so after one sort equal windows are
# neighbours and still know where they stand.
REPEATED_WORDS = """
aggregate(
  transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (s, x) -> s + x)
"""
WINDOWS = """
sort_array(transform(
  slice(words, 1, greatest(size(words) - 2, 0)),
  (w, i) -> shiftleft(xxhash64(w, get(words, i + 1), get(words, i + 2)), bits) | i))
"""
PLACES = """
sort_array(transform(
  filter(windows, (v, k) -> shiftright(get(windows, k - 1), bits) <=> shiftright(v, bits)
                         or shiftright(get(windows, k + 1), bits) <=> shiftright(v, bits)),
  v -> v & (shiftleft(1L, bits) - 1)))
"""

# Equal lines are neighbours after sorting, so the distance between the last ones of two
# groups is how often the line stands in the text.
COUNTED = """
transform(ends, (e, k) -> struct(
  get(lines, e).line as line, get(lines, e).chars as chars, e - coalesce(get(ends, k - 1), -1) as times))
"""


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(BLANKS)) != ""


def text_counts(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``
    (longs) and drop the text. A NULL or empty text has only zeros."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), _has_word)
    split = docs.select(
        *[c for c in docs.columns if c != "text"],
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    placed = (
        split.withColumn("bits", F.length(F.bin(F.size("words"))))
        .withColumn("windows", F.expr(WINDOWS))
        .withColumn("places", F.expr(PLACES))
    )
    return placed.select(
        *[c for c in split.columns if c != "words"],
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.expr(REPEATED_WORDS).alias("n_repeat_words"),
    )


def _lines(docs: DataFrame, host: str) -> DataFrame:
    """Each distinct line of each document: hash of its normalised form, characters, and
    how many ``times`` it stands there."""
    lines = F.filter(F.split(F.coalesce(F.col("row.text"), F.lit("")), "\n"), _has_word)
    hashed = F.transform(
        lines, lambda x: F.struct(F.xxhash64(F.lower(F.btrim(x, F.lit(BLANKS)))).alias("line"), F.length(x).alias("chars"))
    )
    spread = (
        docs.select("key", F.xxhash64("row.text").alias("body"), F.col(f"row.{host}").alias("host"), F.sort_array(hashed).alias("lines"))
        .withColumn("ends", F.expr("filter(transform(lines, (x, i) -> i), i -> not (get(lines, i + 1) <=> get(lines, i)))"))
        .withColumn("counted", F.expr(COUNTED))
    )
    return spread.select("key", "body", "host", F.explode_outer("counted").alias("at")).select("key", "body", "host", "at.*")


def common_lines(docs: DataFrame, host: str = "source", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes of the lines that a host repeats: in at least ``min_documents`` documents
    of different text, however many documents the host has."""
    lines = _lines(carried(docs), host)
    counted = lines.select("host", "line", "body").distinct().groupBy("host", "line").agg(F.count("*").alias("n_docs"))
    return counted.where((F.col("n_docs") >= min_documents) & F.col("line").isNotNull())


def judge(docs: DataFrame, host: str = "source", min_left: float = MIN_LEFT, **limits) -> DataFrame:
    """The documents with their counts and verdict, one row per input row.

    Adds to struct ``row`` (the input columns): the counts of :func:`text_counts`,
    ``common_chars`` (characters in lines that the host repeats across documents, each
    line as often as it stands in the document), ``common`` (hashes of those lines, see
    :func:`without_common_lines`),
    ``base_failed`` (under 50 words, or over half the words in repeated three-word
    windows) and ``kept``. A document is depleted, and not kept, when less than
    ``min_left`` of its characters remain without the common lines. NULL hosts form one
    host. NULL or empty texts fail the base rules. Exact copies count as one document,
    so copying alone does not make a line common.
    """
    rows = carried(docs)
    common = stored(common_lines(docs, host, **limits), "common-lines")
    found = (
        _lines(rows, host).alias("l")
        .join(common.alias("c"), F.expr("l.line = c.line and l.host <=> c.host"))
        .groupBy("key")
        .agg(F.collect_set(F.struct("l.line", "chars", "times")).alias("common"))
    )
    # Stored, since a filter on the verdict would else be pushed into the counting and
    # repeat it for every word.
    counts = text_counts(rows.select("key", F.col("row.text").alias("text"))).dropDuplicates(["key"])
    judged = rows.join(stored(counts, "text-counts"), "key").join(found, "key", "left").withColumn("common", F.coalesce("common", F.expr("array()")))
    base = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    common_chars = F.aggregate("common", F.lit(0).cast("long"), lambda s, x: s + x["chars"] * x["times"])
    left = F.length("row.text") - common_chars
    return (
        judged.withColumn("base_failed", base)
        .withColumn("common_chars", common_chars)
        .withColumn("kept", ~base & F.coalesce(left >= min_left * F.length("row.text"), F.lit(False)))
    )


def without_common_lines(judged: DataFrame) -> DataFrame:
    """The kept documents with their own columns, without the lines their host repeats."""
    fields = [f.name for f in judged.schema["row"].dataType.fields]
    text = F.array_join(
        F.filter(
            F.split("row.text", "\n"),
            lambda x: ~F.exists("common", lambda c: c["line"] == F.xxhash64(F.lower(F.btrim(x, F.lit(BLANKS))))),
        ),
        "\n",
    )
    return judged.where("kept").select(*[text.alias(f) if f == "text" else F.col(f"row.`{f}`") for f in fields])
