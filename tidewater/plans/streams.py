"""Stream jobs replayed from stored topic tables.

Each job reads its table through the file stream source, runs the streaming query with
a checkpoint under the session's shared folder until everything present is processed,
and returns what the sink holds. Running the same job again with the same checkpoint
and output folders resumes without losing or repeating rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import prepare, read_table, run_dir
from tidewater.streaming import actions, purchases, runner


def _folders(spark: SparkSession, name: str, work: str | None) -> tuple[str, str]:
    base = work or run_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def action_stream_enrich(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Decoded actions enriched with user name and age, appended per micro-batch."""
    prepare(spark)
    users = read_table(spark, tables_dir, "app_users")
    schema = read_table(spark, tables_dir, "action_messages").schema
    stream = runner.replay_table(spark, tables_dir, "action_messages", schema)
    enriched = actions.enrich_actions(actions.decode_actions(stream), users)
    out, ckpt = _folders(spark, "action-enrich", work)
    runner.run_append(enriched, out, ckpt)
    return spark.read.parquet(out)


def action_running_counts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Running message counts per user id, joined to the users, complete after each batch."""
    prepare(spark)
    users = read_table(spark, tables_dir, "app_users")
    schema = read_table(spark, tables_dir, "action_messages").schema
    stream = runner.replay_table(spark, tables_dir, "action_messages", schema)
    counts = actions.count_actions(actions.decode_actions(stream))
    out, ckpt = _folders(spark, "action-counts", work)
    runner.run_complete(counts, lambda batch: actions.counts_with_users(batch, users), out, ckpt)
    return spark.read.parquet(out)


def purchase_window_amounts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Latest amount per product and one-minute window from the update stream."""
    prepare(spark)
    stream = runner.replay_table(spark, tables_dir, "purchase_log", purchases.PURCHASE_SCHEMA)
    out, ckpt = _folders(spark, "purchase-amounts", work)
    runner.run_update(purchases.window_amounts(stream), out, ckpt)
    return purchases.latest_per_window(runner.read_update_log(spark, out, purchases.AMOUNT_LOG_SCHEMA))


def purchase_amount_alerts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Last alert per product and window: windows whose amount passed the threshold."""
    prepare(spark)
    stream = runner.replay_table(spark, tables_dir, "purchase_log", purchases.PURCHASE_SCHEMA)
    out, ckpt = _folders(spark, "purchase-alerts", work)
    runner.run_update(purchases.amount_alerts(purchases.window_amounts(stream)), out, ckpt)
    return purchases.latest_per_window(runner.read_update_log(spark, out, purchases.AMOUNT_LOG_SCHEMA))


def purchase_alert_messages(spark: SparkSession, tables_dir: str, work: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every alert message in the order sent: one for each purchase that finds its product's
    amount in the minute above the threshold."""
    prepare(spark)
    stream = runner.replay_table(spark, tables_dir, "purchase_log", purchases.PURCHASE_SCHEMA, files_per_batch)
    out, ckpt = _folders(spark, "purchase-messages", work)

    def step(batch: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
        running = purchases.running_amounts(batch, totals)
        messages = running.where("alert").select("product_key", "window_start", F.col("sent").alias("message_no"), F.col("amount").alias("amount_of_purchases"))
        return messages, purchases.new_totals(running, totals)

    runner.run_with_totals(stream, step, out, os.path.join(os.path.dirname(out), "totals"), purchases.TOTALS_SCHEMA, ckpt)
    return runner.read_update_log(spark, out, purchases.MESSAGE_LOG_SCHEMA).drop("batch_id")


# Reference SQL (DuckDB).
WINDOW_AMOUNTS_SQL = """
SELECT CAST(product_id AS VARCHAR) AS product_key, epoch_ms(date_trunc('minute', event_time)) AS window_start,
       CAST(sum(product_price * purchase_quantity) AS BIGINT) AS amount_of_purchases
FROM purchase_log WHERE received_at <= event_time + INTERVAL 24 HOUR
GROUP BY ALL
"""

ALERT_MESSAGES_SQL = """
WITH sums AS (
  SELECT CAST(product_id AS VARCHAR) AS product_key, epoch_ms(date_trunc('minute', event_time)) AS window_start,
         received_at, purchase_id,
         CAST(sum(product_price * purchase_quantity) OVER (
           PARTITION BY product_id, date_trunc('minute', event_time) ORDER BY received_at, purchase_id
           ROWS UNBOUNDED PRECEDING) AS BIGINT) AS amount
  FROM purchase_log WHERE received_at <= event_time + INTERVAL 24 HOUR
)
SELECT product_key, window_start,
       row_number() OVER (PARTITION BY product_key, window_start ORDER BY received_at, purchase_id, amount) AS message_no,
       amount AS amount_of_purchases
FROM sums WHERE amount > 3000
"""

AMOUNT_ALERTS_SQL = f"SELECT * FROM ({WINDOW_AMOUNTS_SQL}) WHERE amount_of_purchases > 3000"

DECODED_ACTIONS_SQL = """
SELECT kafka_partition, msg_offset,
       strftime(msg_ts, '%Y-%m-%d %H:%M:%S') ||
         CASE WHEN microsecond(msg_ts) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(microsecond(msg_ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS timestamp,
       CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.action') = 'VARCHAR'
            THEN s ->> '$.action' END AS action,
       CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.id') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(s ->> '$.id' AS HUGEINT) BETWEEN -2147483648 AND 2147483647
            THEN CAST(s ->> '$.id' AS INTEGER) END AS id
FROM (SELECT *, try(decode(msg_value)) AS s FROM action_messages)
"""

ACTION_ENRICH_SQL = f"""
SELECT d.kafka_partition, d.msg_offset, d.timestamp, d.action, d.id, u.user_name, u.user_age
FROM ({DECODED_ACTIONS_SQL}) d LEFT JOIN app_users u ON u.id = d.id
"""

ACTION_COUNTS_SQL = f"""
WITH c AS (SELECT id, count(*) AS count FROM ({DECODED_ACTIONS_SQL}) GROUP BY id)
SELECT u.user_name, u.user_age, c.count FROM c LEFT JOIN app_users u ON u.id = c.id
"""
