"""Allow and block rules for addresses: the longest rule on a host and path prefix wins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URLS_PER_SWEEP = 1_000_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, with
    A-Z lower-cased; empty for NULL and for text without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _reversed(host: Column) -> Column:
    return F.array_join(F.reverse(F.split(host, r"\.")), ".")


def _stacks(rules: DataFrame) -> DataFrame:
    """Each rule's interval start with the stack of rules open there: itself and all
    rules of the same host whose path is a prefix of its own, shortest first.

    Conflicting verdicts of one host and path become a block."""
    one = rules.groupBy(_reversed(F.lower("host")).alias("node"), "path").agg(
        F.min("host").alias("host"), F.max("verdict").alias("verdict")
    )
    sizes = one.select("node", F.length("path").alias("size")).distinct()
    outer = one.select("node", F.col("path").alias("outer_path"), F.struct(F.length("path").alias("size"), "host", "path", "verdict").alias("rule"))
    prefixes = one.select("node", "path").join(sizes, "node").where(F.col("size") <= F.length("path"))
    prefixes = prefixes.withColumn("outer_path", F.expr("left(path, size)"))
    return prefixes.join(outer, ["node", "outer_path"]).groupBy("node", "path").agg(F.sort_array(F.collect_list("rule")).alias("stack"))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Verdict for every row of ``pages``: struct ``row`` (its columns), ``host``,
    ``path``, ``rule`` (host and path of the rule that decided, else NULL) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits
    its host and all subdomains where the path starts with the rule's path. The longest
    fitting text of host and path wins, then the longer host. Addresses that no rule
    fits get ``default``.

    Hosts are written from the top-level domain down, so a rule covers one interval of
    sorted addresses. Distinct addresses are put under each of their parent domains that
    has rules, sorted together with the interval starts, and swept once: the last start
    brings the stack of rules open there, from which the address drops those it has
    already left. A domain with many addresses is swept in several parts, each with
    that domain's rules.
    """
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row"), F.col(url).alias("url"))
    rows = rows.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    starts = _stacks(rules)
    labels = sorted(r[0] for r in starts.select(F.size(F.split("node", r"\."))).distinct().collect())
    parts = F.split(_reversed(F.col("host")), r"\.")
    nodes = F.array(*[F.array_join(F.slice(parts, 1, n), ".") for n in labels]) if labels else F.expr("array('')")
    addresses = rows.select("host", "path").distinct().withColumn("node", F.explode(F.array_distinct(nodes)))
    addresses = addresses.join(starts.select("node").distinct(), "node")
    sweeps = addresses.groupBy("node").agg(F.ceil(F.count("*") / URLS_PER_SWEEP).cast("int").alias("sweeps"))
    events = starts.join(sweeps, "node").withColumn("sweep", F.explode(F.sequence(F.lit(0), F.col("sweeps") - 1)))
    spread = addresses.join(sweeps, "node").withColumn("sweep", F.pmod(F.xxhash64("host", "path"), F.col("sweeps")).cast("int"))
    both = events.select("node", "sweep", "path", F.lit(None).cast("string").alias("host"), "stack").unionByName(
        spread.select("node", "sweep", "path", "host"), allowMissingColumns=True
    )
    sweep = Window.partitionBy("node", "sweep").orderBy("path", F.col("host").asc_nulls_first())
    swept = both.withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where(F.col("host").isNotNull())
    fitting = F.filter("open", lambda r: F.startswith(F.col("path"), r["path"]))
    top = F.try_element_at(fitting, F.lit(-1))
    best = (
        swept.select("host", "path", top.alias("rule")).where(F.col("rule").isNotNull())
        .groupBy("host", "path")
        .agg(F.max_by("rule", F.struct(F.length("rule.host") + F.length("rule.path"), F.length("rule.host"))).alias("best"))
    )
    return rows.join(best, ["host", "path"], "left").select(
        "row", "host", "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
