"""Purchase stream: per-product amounts in one-minute tumbling windows and alerts when
a window's amount passes a threshold.

Windows are keyed on the record time; a row arriving more than the allowed lateness
after its record time is dropped. The watermark bounds window state by the same
lateness, so a window's state is released once no row can still reach it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.aggregates import attach

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", T.LongType()),
        T.StructField("purchase_quantity", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Update log of window amounts: one folder per micro-batch.
AMOUNT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("amount_of_purchases", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# Alert messages, one folder per micro-batch.
MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("message_no", T.LongType()),
        T.StructField("amount_of_purchases", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

# What each product and window has come to after a micro-batch.
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("product_key", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("amount", T.LongType()),
        T.StructField("sent", T.LongType()),
        T.StructField("seen", T.TimestampType()),
    ]
)

ALERT_THRESHOLD = 3000
LATENESS = "24 hours"


def counted(purchases: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Rows that arrived no later than ``lateness`` after their record time."""
    late = F.col("received_at") > F.col("event_time") + F.expr(f"INTERVAL {lateness}")
    return purchases.where(~late)


def window_amounts(purchases: DataFrame, size: str = "1 minute", lateness: str = LATENESS) -> DataFrame:
    """``product_key``, ``window_start`` (epoch ms) and the 64-bit amount
    ``sum(price * quantity)`` per product and tumbling window."""
    rows = counted(purchases, lateness)
    if rows.isStreaming:
        rows = rows.withWatermark("event_time", lateness)
    agg = rows.groupBy(F.window("event_time", size).alias("w"), F.col("product_id")).agg(
        F.sum(F.col("product_price") * F.col("purchase_quantity")).cast("bigint").alias("amount_of_purchases")
    )
    return agg.select(
        F.col("product_id").cast("string").alias("product_key"),
        F.unix_millis(F.col("w.start")).alias("window_start"),
        "amount_of_purchases",
    )


def amount_alerts(amounts: DataFrame, threshold: int = ALERT_THRESHOLD) -> DataFrame:
    """Windows whose amount is strictly above ``threshold``. In update mode every
    later purchase in an alerting window emits the window again."""
    return amounts.where(F.col("amount_of_purchases") > F.lit(threshold))


def running_amounts(purchases: DataFrame, totals: DataFrame, threshold: int = ALERT_THRESHOLD, lateness: str = LATENESS) -> DataFrame:
    """Every counted purchase of a batch with the ``amount`` of its product and one-minute
    window once it has arrived, and how many messages were ``sent`` for them by then.

    ``totals`` is what the earlier batches came to. Purchases count in the order of their
    arrival, so any cut of the stream into batches gives the same amounts."""
    keys = ["product_key", "window_start"]
    rows = counted(purchases, lateness).select(
        F.col("product_id").cast("string").alias("product_key"),
        F.unix_millis(F.date_trunc("minute", "event_time")).alias("window_start"),
        (F.col("product_price") * F.col("purchase_quantity")).alias("value"),
        "received_at",
        "purchase_id",
    )
    so_far = Window.partitionBy(*keys).orderBy("received_at", "purchase_id").rowsBetween(Window.unboundedPreceding, 0)
    before = totals.select(*keys, F.col("amount").alias("amount_before"), F.col("sent").alias("sent_before"))
    summed = rows.join(before, keys, "left").withColumn("amount", F.coalesce("amount_before", F.lit(0)) + F.sum("value").over(so_far))
    alert = F.col("amount") > threshold
    sent = F.coalesce("sent_before", F.lit(0)) + F.count_if(alert).over(so_far)
    return summed.withColumn("alert", alert).withColumn("sent", sent).select(*keys, "received_at", "purchase_id", "amount", "alert", "sent")


def new_totals(running: DataFrame, totals: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """``totals`` brought up to date with a batch, without windows that no purchase can
    reach any more."""
    last = F.max_by(F.struct("amount", "sent"), F.struct("received_at", "purchase_id", "sent", "amount"))
    fresh = running.groupBy("product_key", "window_start").agg(last.alias("t"), F.max("received_at").alias("seen"))
    fresh = fresh.select("product_key", "window_start", "t.amount", "t.sent", "seen")
    kept = totals.join(fresh, ["product_key", "window_start"], "left_anti").unionByName(fresh)
    now = kept.agg(F.max("seen").alias("now"))
    closes = F.timestamp_millis("window_start") + F.expr(f"INTERVAL 1 minute + INTERVAL {lateness}")
    return attach(kept, now).where(closes >= F.col("now")).drop("now")


def latest_per_window(changelog: DataFrame) -> DataFrame:
    """The last emitted amount per (product_key, window_start) of an update log with a
    ``batch_id`` column."""
    return changelog.groupBy("product_key", "window_start").agg(
        F.max_by("amount_of_purchases", "batch_id").alias("amount_of_purchases")
    )


def read_avro_topic(spark, servers: str, topic: str, value_schema_json: str) -> DataFrame:
    """Purchases from a topic with a string key and an Avro value of the given schema
    (needs the Kafka and Avro connectors on the classpath). The record time is the
    message timestamp."""
    from pyspark.sql.avro.functions import from_avro

    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
    )
    rec = from_avro(F.col("value"), value_schema_json).alias("p")
    return raw.select(rec, F.col("timestamp").alias("event_time"), F.col("timestamp").alias("received_at")).select(
        "p.*", "event_time", "received_at"
    )


def write_alert_topic(alerts: DataFrame, servers: str, topic: str, value_schema_json: str, checkpoint: str):
    """Alerts keyed by product id with an Avro value (window_start, amount), update mode."""
    from pyspark.sql.avro.functions import to_avro

    out = alerts.select(
        F.col("product_key").alias("key"),
        to_avro(F.struct("window_start", "amount_of_purchases"), value_schema_json).alias("value"),
    )
    return (
        out.writeStream.format("kafka")
        .outputMode("update")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
