"""Stream jobs: alerts on hand-made purchases, restart from a checkpoint, decoding."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.plans import streams
from tidewater.streaming import actions, purchases, runner

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def _purchase(pid, product, price, qty, event, received=None):
    return (pid, product, "p", None, price, qty, event, received or event)


def _write(spark, rows, folder, name="purchase_log.parquet"):
    df = spark.createDataFrame(rows, purchases.PURCHASE_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "_tmp"))
    part = [f for f in os.listdir(os.path.join(folder, "_tmp")) if f.endswith(".parquet")][0]
    os.replace(os.path.join(folder, "_tmp", part), os.path.join(folder, name))


def _alerts(spark, folder, work, name="purchase_log*"):
    stream = runner.replay_table(spark, folder, name, purchases.PURCHASE_SCHEMA)
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    runner.run_update(purchases.amount_alerts(purchases.window_amounts(stream)), out, ckpt)
    log = runner.read_update_log(spark, out, purchases.AMOUNT_LOG_SCHEMA)
    return log, purchases.latest_per_window(log)


def test_alert_cases(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = [_purchase(i, 1, 300, 2, T0 + dt.timedelta(seconds=i)) for i in range(6)]  # ends at 3600
    rows.append(_purchase(10, 2, 300, 100, T0))  # one purchase alerts at 30000
    rows += [_purchase(20 + i, 3, 1000, 1, T0 + dt.timedelta(seconds=i)) for i in range(3)]  # exactly 3000
    rows += [_purchase(30, 4, 2000, 1, T0 + dt.timedelta(seconds=59)),
             _purchase(31, 4, 2000, 1, T0 + dt.timedelta(seconds=60))]  # split by the minute boundary
    rows.append(_purchase(40, 5, 5000, 1, T0, T0 + dt.timedelta(hours=25)))  # too late on arrival
    _write(spark, rows, folder)
    _, final = _alerts(spark, folder, work)
    got = {(r.product_key, r.window_start, r.amount_of_purchases) for r in final.collect()}
    start = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    assert got == {("1", start, 3600), ("2", start, 30000)}


def test_alert_updates_and_restart(spark):
    folder, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write(spark, [_purchase(1, 1, 2000, 2, T0)], folder, "purchase_log.parquet")
    log, final = _alerts(spark, folder, work)
    assert [r.amount_of_purchases for r in final.collect()] == [4000]
    # A second file arrives; the restarted query adds to the same window's state.
    _write(spark, [_purchase(2, 1, 1000, 1, T0 + dt.timedelta(seconds=5))], folder, "purchase_log_2.parquet")
    log, final = _alerts(spark, folder, work)
    # Two emissions of the same window: 4000, then 5000 after the restart.
    assert sorted(r.amount_of_purchases for r in log.collect()) == [4000, 5000]
    assert [r.amount_of_purchases for r in final.collect()] == [5000]


def test_stream_equals_batch(spark, sf001):
    got = streams.purchase_window_amounts(spark, sf001)
    batch = purchases.window_amounts(spark.read.parquet(os.path.join(sf001, "purchase_log.parquet")))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_window_amounts_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(streams.purchase_window_amounts(spark, folder), folder, streams.WINDOW_AMOUNTS_SQL)
        assert_same(streams.purchase_amount_alerts(spark, folder), folder, streams.AMOUNT_ALERTS_SQL)


def test_running_counts_match_python(spark, sf001):
    """Counts per decoded id against a brute-force count with the json module."""
    import collections

    msgs = spark.read.parquet(os.path.join(sf001, "action_messages.parquet")).collect()
    users = {r.id: (r.user_name, r.user_age) for r in spark.read.parquet(os.path.join(sf001, "app_users.parquet")).collect()}
    per_id = collections.Counter(
        _py_decode(bytes(r.msg_value) if r.msg_value is not None else None, lossy=True)[1] for r in msgs
    )
    want = sorted(((*users.get(i, (None, None)), n) for i, n in per_id.items()), key=str)
    got = sorted((tuple(r) for r in streams.action_running_counts(spark, sf001).collect()), key=str)
    assert got == want


def test_running_counts_law_on_odd_rows(spark, odd):
    got = streams.action_running_counts(spark, odd)
    total = spark.read.parquet(os.path.join(odd, "action_messages.parquet")).count()
    assert got.agg(F.sum("count")).first()[0] == total


def _py_decode(value: bytes | None, lossy: bool = False):
    """Brute-force decoding with the standard json module."""
    if value is None:
        return None, None
    try:
        doc = json.loads(value.decode("utf-8", errors="replace" if lossy else "strict"))
    except Exception:
        return None, None
    if not isinstance(doc, dict):
        return None, None
    i = doc.get("id")
    ok_id = isinstance(i, int) and not isinstance(i, bool) and -(2**31) <= i < 2**31
    a = doc.get("action")
    return (a if isinstance(a, str) else None), (i if ok_id else None)


def test_decode_matches_python(spark, odd):
    msgs = spark.read.parquet(os.path.join(odd, "action_messages.parquet"))
    got = {(r.kafka_partition, r.msg_offset): (r.action, r.id) for r in actions.decode_actions(msgs).collect()}
    for r in msgs.collect():
        raw = bytes(r.msg_value) if r.msg_value is not None else None
        try:
            raw is None or raw.decode("utf-8")
        except UnicodeDecodeError:
            continue  # action of invalid UTF-8 is not fixed
        assert got[(r.kafka_partition, r.msg_offset)] == _py_decode(raw), raw


def test_enrich_resumes_without_repeats(spark, sf001):
    work = tempfile.mkdtemp()
    first = streams.action_stream_enrich(spark, sf001, work=work).count()
    again = streams.action_stream_enrich(spark, sf001, work=work)
    assert again.count() == first == spark.read.parquet(os.path.join(sf001, "action_messages.parquet")).count()
    assert again.select("kafka_partition", "msg_offset").distinct().count() == first
    unknown = again.where(F.col("id").isNull() | (F.col("id") == 0) | (F.col("id") > 500))
    assert unknown.where(F.col("user_name").isNotNull()).count() == 0


def test_replay_reads_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    from tidewater.plans import streams

    purchases = spark.read.parquet(os.path.join(sf001, "purchase_log.parquet"))
    purchases.repartition(3).write.parquet(str(tmp_path / "purchase_log.parquet"))
    want = {tuple(r) for r in streams.purchase_window_amounts(spark, sf001).collect()}
    assert want and {tuple(r) for r in streams.purchase_window_amounts(spark, str(tmp_path)).collect()} == want


def test_messages_do_not_depend_on_batches(spark, tmp_path):
    """Eight equal purchases of a minute, in files that the stream reads one by one, with a
    stop between them; the message numbers go on where they stood."""
    import datetime as dt

    start = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(i, 9, "tea", None, 300, 2, start, start + dt.timedelta(seconds=i)) for i in range(8)]
    rows += [(20, 8, "cup", None, 3001, 1, start, start), (20, 8, "cup", None, 3001, 1, start, start)]
    rows += [(30, 9, "tea", None, 9000, 1, start, start + dt.timedelta(hours=25))]
    table, work = tmp_path / "purchase_log.parquet", str(tmp_path / "work")
    log = None
    for k, part in enumerate((rows[:3], rows[3:7], rows[7:])):
        spark.createDataFrame(part, purchases.PURCHASE_SCHEMA).coalesce(1).write.mode("append").parquet(str(table))
        if k:
            log = streams.purchase_alert_messages(spark, str(tmp_path), work, files_per_batch=1)
    got = sorted(tuple(r)[0:1] + tuple(r)[2:] for r in log.collect())
    assert got == [("8", 1, 3001), ("8", 2, 6002), ("9", 1, 3600), ("9", 2, 4200), ("9", 3, 4800)]


def test_closed_windows_leave_the_totals(spark):
    import datetime as dt

    seen = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    old, fresh = (int((seen - dt.timedelta(hours=h)).timestamp() * 1000) for h in (25, 23))
    totals = spark.createDataFrame([("1", old, 5, 0, seen), ("1", fresh, 6, 0, seen)], purchases.TOTALS_SCHEMA)
    running = purchases.running_amounts(spark.createDataFrame([], purchases.PURCHASE_SCHEMA), totals)
    assert [r.amount for r in purchases.new_totals(running, totals).collect()] == [6]
