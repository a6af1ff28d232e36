"""Find licences and copyright notices in texts by ordered signature rules.

A rule's pattern is tried only on texts that hold its keyword. Detections may overlap, as
the name of a licence stands inside its notice: one that lies within another of at least
its priority is suppressed, so the most telling signature of each place remains.
"""

from __future__ import annotations

import json
from itertools import groupby
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import license_rules
from tidewater.llm.rows import row_key, stored

GROUPS = "array<struct<keyword string, rules array<struct<rank int, priority int, label string, pattern string>>>>"
#: How sure a text under a licence is from its best detection's priority, 1 to 4.
CERTAINTY = (0.4, 0.7, 0.9, 1.0)

# A mark before every match tells the matches' words apart once the text is split, so all
# places of a rule come from one pass.
PLACES = """
flatten(transform(
  filter(
    flatten(transform(filter(groups, g -> contains(words, g.keyword)), g -> g.rules)),
    r -> words rlike r.pattern),
  r -> zip_with(
    filter(transform(split(regexp_replace(words, r.pattern, '\\u0001$0'), ' '), (w, i) -> if(startswith(w, '\\u0001'), i - 1L, null)), i -> i is not null),
    regexp_extract_all(words, r.pattern, 0),
    (start, match) -> struct(r.rank, r.priority, r.label, start, start + length(match) - length(replace(match, ' ', '')) + 1 as end))))
"""


def _spaced(text: Column) -> Column:
    """The words of a text, A-Z in lower case, with one space around each."""
    lower = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def _grouped(rules: list[dict]) -> Column:
    """The rules under their keywords, as a constant. Patterns match whole words."""
    whole = [r | {"pattern": f"(?<= )(?:{r['pattern']})(?= )"} for r in rules]
    groups = [{"keyword": k, "rules": list(own)} for k, own in groupby(whole, lambda r: r["keyword"])]
    return F.from_json(F.lit(json.dumps(groups)), GROUPS)


def scan(docs: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    """Licences of every document, one row per input row.

    Columns: ``doc_id``, ``key`` (see :func:`rows.row_key`), ``n_words`` (runs of letters,
    digits and characters beyond ASCII), ``found`` (detections by place: ``rank`` of the
    rule, ``priority``, ``label``, ``start`` and ``end`` in words, ``suppressed``),
    ``labels`` (sorted, of detections that are not suppressed) and ``score`` (certainty of
    the best of them, 0 without any).

    ``rules`` default to :func:`license_rules.rules`. Of detections at the same place and
    with the same priority the rule written first stays. NULL and empty texts have no words
    and no detections.
    """
    words = docs.select("doc_id", row_key().alias("key"), F.array(F.struct(_spaced(F.col("text")).alias("words"))).alias("text"))
    # Unpacking one struct keeps Spark from copying the cleaning of the text into every use.
    words = words.select("doc_id", "key", F.inline_outer("text")).withColumn("groups", _grouped(rules or license_rules.rules()))
    n_words = F.length("words") - F.length(F.replace("words", F.lit(" "))) - 1
    marked = stored(words.select("doc_id", "key", n_words.cast("long").alias("n_words"), F.expr(PLACES).alias("places")), "license-places")

    places = marked.where(F.size("places") > 0).dropDuplicates(["key"]).select("key", F.inline("places"))
    before = Window.partitionBy("key").orderBy("start", F.desc("end"), F.desc("priority"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    # All places before this one in that order start no later, so the furthest end decides.
    furthest = F.array(*[F.max(F.when(F.col("priority") >= level, F.col("end"))).over(before) for level in range(1, len(CERTAINTY) + 1)])
    judged = places.withColumn("suppressed", F.coalesce(F.get(furthest, F.col("priority") - 1) >= F.col("end"), F.lit(False)))
    left = ~F.col("suppressed")
    found = judged.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "rank", "priority", "label", "suppressed"))).alias("found"),
        F.array_sort(F.collect_set(F.when(left, F.col("label")))).alias("labels"),
        F.max(F.when(left, F.get(F.array(*map(F.lit, CERTAINTY)), F.col("priority") - 1))).alias("score"),
    )
    return marked.join(found, "key", "left").select(
        "doc_id", "key", "n_words",
        F.coalesce("found", F.expr("array()")).alias("found"),
        F.coalesce("labels", F.expr("array()")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
