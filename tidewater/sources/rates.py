"""Stored daily currency-rate responses: a JSON object whose ``Valute`` object maps a
currency code to its record. Parsed on the JVM with ``from_json``; the map keeps the
object's key order, so ``posexplode`` also yields each record's position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_SCHEMA = (
    "struct<Date:string, Valute:map<string, struct<ID:string, NumCode:string, CharCode:string, "
    "Nominal:int, Name:string, Value:double, Previous:double>>>"
)


def _records(pages: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("body"), RATE_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = pages.select("page_id", doc.alias("doc")).where(F.col("doc.Valute").isNotNull())
    return parsed.select(
        "page_id",
        F.try_to_date(F.substring("doc.Date", 1, 10), "yyyy-MM-dd").alias("rate_date"),
        F.posexplode("doc.Valute").alias("pos", "char_code", "r"),
    )


def flatten_rates(pages: DataFrame) -> DataFrame:
    """One row per response and currency; change = value - previous to 4 places."""
    recs = _records(pages)
    return recs.select(
        "page_id",
        "rate_date",
        "char_code",
        F.col("r.ID").alias("id"),
        F.col("r.NumCode").alias("num_code"),
        F.col("r.Name").alias("name"),
        F.col("r.Nominal").alias("nominal"),
        F.col("r.Value").alias("value"),
        F.col("r.Previous").alias("previous"),
        F.round(F.col("r.Value") - F.col("r.Previous"), 4).alias("change"),
    )


def top_rate_per_response(pages: DataFrame) -> DataFrame:
    """Per response, the record with the largest quoted value; first in the object wins ties."""
    recs = _records(pages).where(F.col("r.Value").isNotNull())
    best = recs.groupBy("page_id").agg(
        F.max_by(F.struct("rate_date", "char_code", F.col("r.Value").alias("value")), F.struct(F.col("r.Value"), -F.col("pos"))).alias("b")
    )
    return best.select("page_id", "b.rate_date", "b.char_code", "b.value")

