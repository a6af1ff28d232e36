"""Web analytics over the site hit log: visitors, traffic sources, funnels, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import counts_with_share
from tidewater.operators.ranking import top_k
from tidewater.operators.relational import classify_by_terms, last_by_user_join, latest_before, lookup, stack_and_sum
from tidewater.session import prepare, read_table, run_dir
from tidewater.sources.files import read_csv, write_csv

# Regions and their city terms, in priority order.
REGION_TERMS = [
    ("Центр", ["москва", "тула", "ярославль"]),
    ("Северо-Запад", ["петербург", "псков", "мурманск"]),
    ("Дальний Восток", ["владивосток", "сахалин", "хабаровск"]),
]

NEWS_URL_PATTERN = r"/[0-9]{8}-"


def _hits(spark, tables_dir) -> DataFrame:
    return read_table(prepare(spark), tables_dir, "site_hits")


def _visits(spark, tables_dir) -> DataFrame:
    return _hits(spark, tables_dir).where(F.col("hit_kind") == "visit")


def top_visitors(spark: SparkSession, tables_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` users with the most logged hits (64-bit ids kept exact)."""
    per_user = _hits(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"))
    return top_k(per_user, [F.col("hits").desc(), F.col("user_id").asc()], k).select("rank", "user_id", "hits")


def source_type(source="traffic_source", region="region") -> F.Column:
    """organic for search engines; ad for paid and e-mail in Russia, other elsewhere
    (a missing region included); anything else passes through."""
    s, r = F.col(source), F.col(region)
    return (
        F.when(s.isin("yandex", "google"), F.lit("organic"))
        .when(s.isin("paid", "email") & r.eqNullSafe(F.lit("Russia")), F.lit("ad"))
        .when(s.isin("paid", "email"), F.lit("other"))
        .otherwise(s)
    )


def traffic_source_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per recoded source type and its share of typed visits."""
    typed = _visits(spark, tables_dir).select(source_type().alias("source_type")).where(F.col("source_type").isNotNull())
    return counts_with_share(typed, "source_type", "visits", "share")


def funnel_rows(hits: DataFrame) -> DataFrame:
    """Visit rows of users whose last purchase has a category, with that category."""
    purchases = hits.where(F.col("hit_kind") == "purchase")
    visits = hits.where(F.col("hit_kind") == "visit")
    return last_by_user_join(visits, purchases)


def visit_purchase_funnel(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Funnel rows written as headered CSV (replacing earlier output) and read back."""
    out = funnel_rows(_hits(spark, tables_dir))
    path = output or run_dir(spark, "visit-purchase-funnel")
    write_csv(out, path)
    return read_csv(spark, path, "user_id bigint, source string, category string")


def channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per traffic source of the buyer's last visit before each purchase;
    the NULL row has purchases without such a visit or source."""
    hits = _hits(spark, tables_dir).dropDuplicates(["hit_id"]).where(F.col("hit_kind").isin("visit", "purchase"))
    hits = hits.select("hit_id", "user_id", "hit_ts", "hit_kind", "traffic_source", "amount")
    bought = latest_before(hits, F.col("hit_kind") == "visit", "user_id", "hit_ts", "hit_id", "traffic_source")
    return bought.groupBy(F.col("latest.traffic_source").alias("traffic_source")).agg(
        F.count("*").alias("purchases"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,4)").alias("revenue")
    )


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits, purchase amounts and user actions side by side for every hour in which any
    of the three logs has a row. Each log is summed per hour before they are put together."""

    def per_hour(rows: DataFrame, time: str, measure: F.Column) -> DataFrame:
        return rows.groupBy(F.date_trunc("hour", time).alias("hour")).agg(measure)

    spent = F.sum(F.col("product_price") * F.col("purchase_quantity")).alias("purchase_amount")
    logs = [
        per_hour(_visits(spark, tables_dir), "hit_ts", F.count("*").alias("visits")),
        per_hour(read_table(spark, tables_dir, "purchase_log"), "event_time", spent),
        per_hour(read_table(spark, tables_dir, "action_messages"), "msg_ts", F.count("*").alias("actions")),
    ]
    return stack_and_sum([log.where("hour is not null") for log in logs], "hour")


def search_keyword_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct keyword with the first region whose city term it contains."""
    kw = _hits(spark, tables_dir).where(F.col("search_keyword").isNotNull())
    per_kw = kw.groupBy("search_keyword").agg(F.count(F.lit(1)).alias("hits"))
    return classify_by_terms(per_kw, "search_keyword", REGION_TERMS, "region").select("search_keyword", "region", "hits")


def news_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visited URLs carrying an eight-digit date and a hyphen, with visit counts."""
    v = _visits(spark, tables_dir).where(F.col("url").rlike(NEWS_URL_PATTERN))
    return v.groupBy("url").agg(F.count(F.lit(1)).alias("visits"))


def visits_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits divided by distinct visiting users, to 2 places.

    Distinct users are counted after a per-user pre-aggregate, so the distinct count
    shuffles one row per user and partition instead of one per visit."""
    per_user = _visits(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("visits"),
        F.count(F.lit(1)).alias("users"),
    ).select("visits", "users", F.round(F.try_divide(F.col("visits").cast("double"), F.col("users").cast("double")), 2).alias("visits_per_user"))


def keyword_length_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search queries per number of space-separated words, in percent."""
    kw = _hits(spark, tables_dir).where(F.col("search_keyword").isNotNull())
    words = kw.select(F.size(F.split("search_keyword", " ")).cast("int").alias("words"))
    return counts_with_share(words, "words", "queries", "share_percent", scale=100.0, places=2)


def user_lookup(spark: SparkSession, tables_dir: str, ids=(0, 1, 7, 250, 500, 501)) -> DataFrame:
    """Requested user ids with their record, or a not-found row."""
    users = read_table(prepare(spark), tables_dir, "app_users")
    return lookup(users, "id", list(ids), ["user_name", "user_age"])


def import_logs(spark: SparkSession, purchase_log: str, visit_log: str) -> DataFrame:
    """Both exported text logs as one table ``(log, user_id, value)``, one row per line.

    Purchases are JSON objects; visits are a user id, a comma and the traffic source up to
    the end of the line. The header line of each file is skipped. A source loses white
    space at its end and is NULL if nothing is left."""

    def lines(path: str) -> DataFrame:
        # No text holds the separator, so the reader only drops headers and splits lines.
        return spark.read.schema("line string").option("header", True).option("sep", "\x01").option("quote", "").csv(path)

    bought = lines(purchase_log).select(F.from_json("line", "user_id string, category string").alias("r"))
    purchases = bought.select(
        F.lit("purchase").alias("log"), F.col("r.user_id").try_cast("bigint").alias("user_id"), F.col("r.category").alias("value")
    )
    source = F.regexp_replace(F.regexp_extract("line", "^[^,]*,(.*)", 1), r"(?U)\s+\z", "")
    visits = lines(visit_log).select(
        F.lit("visit").alias("log"),
        F.substring_index("line", ",", 1).try_cast("bigint").alias("user_id"),
        F.nullif(source, F.lit("")).alias("value"),
    )
    return purchases.unionByName(visits)


# Reference SQL (DuckDB).
TOP_VISITORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS rank, user_id, count(*) AS hits
FROM site_hits GROUP BY user_id ORDER BY hits DESC, user_id LIMIT 1
"""

TRAFFIC_SOURCE_TYPES_SQL = """
WITH t AS (SELECT CASE WHEN traffic_source IN ('yandex', 'google') THEN 'organic'
                       WHEN traffic_source IN ('paid', 'email') AND region IS NOT DISTINCT FROM 'Russia' THEN 'ad'
                       WHEN traffic_source IN ('paid', 'email') THEN 'other'
                       ELSE traffic_source END AS source_type
           FROM site_hits WHERE hit_kind = 'visit')
SELECT source_type, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share
FROM t WHERE source_type IS NOT NULL GROUP BY source_type
"""

FUNNEL_SQL = """
WITH last AS (SELECT user_id, arg_max_null(category, (hit_ts, hit_id)) AS category
              FROM site_hits WHERE hit_kind = 'purchase' GROUP BY user_id)
SELECT v.user_id, v.traffic_source AS source, l.category
FROM site_hits v JOIN last l USING (user_id)
WHERE v.hit_kind = 'visit' AND l.category IS NOT NULL AND l.category <> ''
"""

KEYWORD_REGIONS_SQL = """
SELECT search_keyword,
  CASE WHEN contains(search_keyword, 'москва') OR contains(search_keyword, 'тула') OR contains(search_keyword, 'ярославль')
         THEN 'Центр'
       WHEN contains(search_keyword, 'петербург') OR contains(search_keyword, 'псков') OR contains(search_keyword, 'мурманск')
         THEN 'Северо-Запад'
       WHEN contains(search_keyword, 'владивосток') OR contains(search_keyword, 'сахалин')
         OR contains(search_keyword, 'хабаровск') THEN 'Дальний Восток'
       ELSE 'undefined' END AS region,
  count(*) AS hits
FROM site_hits WHERE search_keyword IS NOT NULL GROUP BY search_keyword
"""

NEWS_URL_SQL = """
SELECT url, count(*) AS visits FROM site_hits
WHERE hit_kind = 'visit' AND regexp_matches(url, '/[0-9]{8}-') GROUP BY url
"""

VISITS_PER_USER_SQL = """
SELECT count(*) AS visits, count(DISTINCT user_id) AS users,
       round(CASE WHEN count(DISTINCT user_id) = 0 THEN NULL ELSE count(*) / count(DISTINCT user_id) END, 2)
       AS visits_per_user
FROM site_hits WHERE hit_kind = 'visit'
"""

KEYWORD_LENGTH_SQL = """
WITH w AS (SELECT CAST(len(string_split(search_keyword, ' ')) AS INTEGER) AS words FROM site_hits
           WHERE search_keyword IS NOT NULL)
SELECT words, count(*) AS queries, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS share_percent
FROM w GROUP BY words
"""

USER_LOOKUP_SQL = """
WITH r AS (SELECT DISTINCT unnest([0, 1, 7, 250, 500, 501]) AS id)
SELECT CAST(r.id AS INTEGER) AS id, u.id IS NOT NULL AS found, u.user_name, u.user_age
FROM r LEFT JOIN app_users u ON u.id = r.id
"""

CHANNEL_REVENUE_SQL = """
WITH hits AS (SELECT DISTINCT ON (hit_id) * FROM site_hits),
credited AS (
  SELECT p.hit_id, any_value(p.amount) AS amount, arg_max({'s': v.traffic_source}, (v.hit_ts, v.hit_id)).s AS traffic_source
  FROM hits p LEFT JOIN hits v ON v.user_id = p.user_id AND v.hit_kind = 'visit' AND v.hit_ts <= p.hit_ts
  WHERE p.hit_kind = 'purchase' GROUP BY p.hit_id
)
SELECT traffic_source, count(*) AS purchases, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,4)) AS revenue
FROM credited GROUP BY traffic_source
"""

HOURLY_ACTIVITY_SQL = """
WITH logs AS (
  SELECT hit_ts AS t, 1 AS visits, 0 AS spent, 0 AS actions FROM site_hits WHERE hit_kind = 'visit'
  UNION ALL SELECT event_time, 0, product_price * purchase_quantity, 0 FROM purchase_log
  UNION ALL SELECT msg_ts, 0, 0, 1 FROM action_messages
)
SELECT date_trunc('hour', t) AS hour, CAST(sum(visits) AS BIGINT) AS visits,
       CAST(sum(spent) AS BIGINT) AS purchase_amount, CAST(sum(actions) AS BIGINT) AS actions
FROM logs WHERE t IS NOT NULL GROUP BY 1
"""
