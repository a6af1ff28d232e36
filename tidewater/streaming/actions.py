"""The user-action topic: decode JSON messages, enrich them with the user lookup, and
keep running counts per user id.

Transforms accept a batch or a streaming DataFrame with the message-source columns
``topic, kafka_partition, msg_offset, msg_key, msg_value, msg_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import utc_text


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message columns used here."""
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_ts"),
    )


def read_topic(spark, servers: str, topic: str) -> DataFrame:
    """Subscribe to a topic from the earliest offset, tolerating lost offsets
    (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return kafka_columns(raw)


def decode_actions(messages: DataFrame) -> DataFrame:
    """``id`` (a JSON integer in 32-bit range, else NULL), ``action`` (a JSON string,
    else NULL) and the broker time as UTC text. Bad JSON gives NULL fields, never an
    error; the JSON is parsed once into a VARIANT and typed fields are read from it."""
    v = F.expr("try_parse_json(CAST(msg_value AS STRING))")
    with_v = messages.withColumn("_v", v)
    id_type = F.expr("schema_of_variant(variant_get(_v, '$.id'))")
    action_type = F.expr("schema_of_variant(variant_get(_v, '$.action'))")
    return with_v.select(
        "kafka_partition",
        "msg_offset",
        utc_text("msg_ts").alias("timestamp"),
        F.when(action_type == "STRING", F.expr("try_variant_get(_v, '$.action', 'string')")).alias("action"),
        F.when(id_type == "BIGINT", F.expr("try_variant_get(_v, '$.id', 'int')")).alias("id"),
    )


def enrich_actions(decoded: DataFrame, users: DataFrame) -> DataFrame:
    """Stream-static left join on id: unknown and NULL ids keep NULL attributes.
    The user table is a small static lookup and is broadcast to every task."""
    lookup = users.select("id", "user_name", "user_age")
    return decoded.join(F.broadcast(lookup), "id", "left").select(
        "kafka_partition", "msg_offset", "timestamp", "action", "id", "user_name", "user_age"
    )


def count_actions(decoded: DataFrame) -> DataFrame:
    """Messages per decoded id since the start (NULL id is one group)."""
    return decoded.groupBy("id").agg(F.count(F.lit(1)).alias("count"))


def counts_with_users(counts: DataFrame, users: DataFrame) -> DataFrame:
    """Counts joined to the users after counting; the id itself is not emitted."""
    lookup = users.select("id", "user_name", "user_age")
    return counts.join(F.broadcast(lookup), "id", "left").select("user_name", "user_age", "count")
