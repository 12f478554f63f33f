"""Stream jobs replayed over several micro-batches: equal to their one-batch and brute-force answers,
unchanged by a repeated batch, and resumable."""

import os
import random
import tempfile
import time
from collections import defaultdict

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from clickloom.plans import job_sql
from clickloom.session import Workspace
from clickloom.sources.tables import SCHEMAS, read_stream_folder, read_table, read_text_stream, table_path
from clickloom.streaming import pagelog, txns
from clickloom.streaming import visits as stream_visits
from clickloom.streaming.panes import sum_panes
from clickloom.streaming.state import DISK_STATE, BatchLog, drain_with_batches, state_on_disk
from tests.oracle import assert_same_rows, data_dir, duckdb_rows

EPOCH_2024 = 1709251200  # 2024-03-01 00:00:00 UTC


def stage(batches: list[list[dict]], schema: pa.Schema) -> str:
    """Write each batch as one Parquet file, in the order in which the stream shall read them, into a new folder."""
    folder = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    now = time.time() - 1000
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"batch-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (now + i, now + i))
    return folder


def stage_table(folder: str, name: str, order_by: str, parts: int, delayed: bool = False) -> str:
    """Cut a table into files; ``delayed`` delivers the oldest one last, more than a day late."""
    table = pq.read_table(table_path(folder, name)).sort_by(order_by)
    rows = table.to_pylist()
    size = -(-len(rows) // parts)
    batches = [rows[i:i + size] for i in range(0, len(rows), size)]
    return stage(batches[1:] + batches[:1] if delayed else batches, table.schema)


CLICK_SCHEMA = pa.schema([("msg_offset", pa.int64()), ("topic", pa.string()), ("kafka_partition", pa.int32()),
                          ("published_at", pa.timestamp("us", tz="UTC")), ("value", pa.string())])


def clicks(events):
    """Made-up click messages: (publish second, user, ad) -> message rows with offsets."""
    import datetime as dt
    out = []
    for i, (sec, user, ad) in enumerate(events):
        ts = dt.datetime.fromtimestamp(EPOCH_2024 + sec, dt.timezone.utc)
        out.append({"msg_offset": i, "topic": "adlog", "kafka_partition": 0, "published_at": ts,
                    "value": f"{(EPOCH_2024 + sec) * 1000} North Nørlor {user} {ad}"})
    return out


def blacklist_by_hand(events, threshold=30):
    """Sequential statement of the ban rules, one 3-second batch at a time."""
    counters, banned = {}, set()
    by_slot = defaultdict(list)
    for sec, user, ad in events:
        by_slot[sec // 3].append((user, ad))
    for slot in sorted(by_slot):
        counts = defaultdict(int)
        for user, ad in by_slot[slot]:
            if user not in banned:
                counts[("2024-03-01", user, ad)] += 1
        newly = set()
        for key, c in counts.items():
            if c >= threshold:
                newly.add(key[1])
            else:
                counters[key] = counters.get(key, 0) + c
                if counters[key] >= threshold:
                    newly.add(key[1])
        banned |= newly
    return sorted((k[0], k[1], k[2], v) for k, v in counters.items()), sorted(banned)


def test_retract_changelog_golden(spark):
    schema = pa.schema([(f.name, pa.string() if f.dataType.simpleString() == "string" else
                         pa.timestamp("us", tz="UTC") if f.dataType.simpleString() == "timestamp" else pa.int64())
                        for f in SCHEMAS["web_visits"].fields])
    import datetime as dt
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

    def visit(browser):
        return {"browser": browser, "cookie_id": "c", "open_time": t, "page_url": "/", "ip": "1",
                "open_timestamp": 0, "received_at": t}

    folder = stage([[visit("Chrome"), visit("IE")], [visit("IE")], [visit(None), visit(None)]], schema)
    stream = read_stream_folder(spark, folder, SCHEMAS["web_visits"], 1)
    changes = stream_visits.run_retract_counts(spark, stream, Workspace(spark, "test_retract")).read()
    got = sorted((tuple(r) for r in changes.collect()), key=lambda r: (r[0] or "", r[1], r[2]))
    assert got == sorted(
        [("Chrome", 1, True), ("IE", 1, True), ("IE", 1, False), ("IE", 2, True), (None, 1, True),
         (None, 1, False), (None, 2, True)], key=lambda r: (r[0] or "", r[1], r[2]))


def test_late_visits_same_over_many_batches(spark):
    folder = data_dir("sf0.001")
    staged = stage_table(folder, "web_visits", "received_at", 4)
    w = F.window("open_time", "10 seconds")
    stream = read_stream_folder(spark, staged, SCHEMAS["web_visits"], 1).select(
        "browser", "open_time", "received_at", w.start.alias("window_start"), w.end.alias("window_end"))
    schema = stream.drop("open_time", "received_at").schema
    kept, state = stream_visits.run_late_filter(spark, stream, Workspace(spark, "test_late"), F.col("received_at"),
                                               F.unix_micros("received_at"), "open_time", F.col("window_end"), 2,
                                               schema)
    result = kept.read().groupBy("browser", "window_start", "window_end").agg(F.count(F.lit(1)).alias("visits"))
    assert_same_rows(result, job_sql("stream_late_visits"), folder)
    total = duckdb_rows("SELECT count(*) FROM web_visits", folder)[0][0]
    assert kept.read().count() + stream_visits.dropped_rows(state).first()[0] == total


def test_pv_uv_same_over_many_batches(spark):
    folder = data_dir("sf0.001")
    staged = stage_table(folder, "page_log_messages", "published_at", 3)
    stream = pagelog.parse_page_log(read_stream_folder(spark, staged, SCHEMAS["page_log_messages"], 1)).where(
        "is_valid").withWatermark("published_at", "10 minutes").dropDuplicates(["msg_offset", "published_at"])
    result, _ = pagelog.run_pv_uv(spark, stream, Workspace(spark, "test_pvuv"))
    assert_same_rows(result, job_sql("stream_pv_uv"), folder)


def test_top2_changes_golden(spark):
    import datetime as dt
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    schema = pa.schema([("txn_id", pa.int64()), ("account_id", pa.int64()), ("txn_ts", pa.timestamp("us", tz="UTC")),
                        ("amount", pa.float64())])
    b1 = [{"txn_id": i, "account_id": 7, "txn_ts": t, "amount": a} for i, a in enumerate([5.0, 5.0, 3.0, None])]
    b2 = [{"txn_id": 10, "account_id": 7, "txn_ts": t, "amount": 7.0}]
    folder = stage([b1, b2], schema)
    stream = read_stream_folder(spark, folder, SCHEMAS["account_txns"], 1)
    changes = txns.run_top2(spark, stream, Workspace(spark, "test_top2")).read()
    got = sorted(tuple(r) for r in changes.collect())
    assert got == [(0, 7, 1, 5.0, True), (0, 7, 2, 5.0, True), (1, 7, 1, 5.0, False), (1, 7, 1, 7.0, True)]


def test_latest_docs_same_over_many_batches(spark):
    folder = data_dir("sf0.001")
    staged = stage_table(folder, "page_log_messages", "published_at", 3, delayed=True)
    stream = pagelog.parse_page_log(read_stream_folder(spark, staged, SCHEMAS["page_log_messages"], 1)).where(
        "is_valid")
    result = pagelog.run_latest_docs(spark, stream, Workspace(spark, "test_docs"))
    assert_same_rows(result, job_sql("stream_latest_user_doc"), folder)


def test_page_log_table_keeps_delayed_messages(spark):
    folder = data_dir("sf0.001")
    staged = stage_table(folder, "page_log_messages", "published_at", 3, delayed=True)
    stream = pagelog.parse_page_log(read_stream_folder(spark, staged, SCHEMAS["page_log_messages"], 1))
    table, _ = pagelog.run_page_log_table(spark, stream, Workspace(spark, "test_log_table"))
    assert_same_rows(table.read(), job_sql("stream_page_log_table"), folder)


def top2_by_hand(batches):
    """Per batch, the top-2 changes stated directly: compare each account's top 2 before and after the batch."""
    state, out = {}, []
    for batch_id, rows in enumerate(batches):
        touched = {}
        for r in rows:
            if r["amount"] is not None:
                touched.setdefault(r["account_id"], []).append(r["amount"])
        for account, amounts in touched.items():
            old = state.get(account, [])
            new = sorted(old + amounts, reverse=True)[:2]
            for rank in (1, 2):
                o = old[rank - 1] if len(old) >= rank else None
                n = new[rank - 1] if len(new) >= rank else None
                if o != n:
                    if o is not None:
                        out.append((batch_id, account, rank, o, False))
                    if n is not None:
                        out.append((batch_id, account, rank, n, True))
            state[account] = new
    return sorted(out)


def test_top2_changes_equal_direct_statement(spark):
    import datetime as dt
    rng = random.Random(4)
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    schema = pa.schema([("txn_id", pa.int64()), ("account_id", pa.int64()), ("txn_ts", pa.timestamp("us", tz="UTC")),
                        ("amount", pa.float64())])
    batches, txn = [], 0
    for _ in range(4):
        rows = []
        for _ in range(rng.randint(1, 30)):
            rows.append({"txn_id": txn, "account_id": rng.choice([1, 2, 3]), "txn_ts": t,
                         "amount": rng.choice([None, 0.5, 0.5, 750.0, float(rng.randint(1, 50))])})
            txn += 1
        batches.append(rows)
    stream = read_stream_folder(spark, stage(batches, schema), SCHEMAS["account_txns"], 1)
    got = sorted(tuple(r) for r in txns.run_top2(spark, stream, Workspace(spark, "test_top2_random")).read().collect())
    assert got == top2_by_hand(batches)


@pytest.mark.parametrize("size,slide", [(10, 1), (9, 3), (6, 6)])
def test_windows_from_panes_equal_windows_from_rows(spark, size, slide):
    rng = random.Random(size)
    rows = [(rng.choice(["a", "b", None]), EPOCH_2024 + rng.randrange(90), rng.choice([1, 1, 0])) for _ in range(200)]
    table = spark.createDataFrame(rows, "k string, t long, n long").withColumn("ts", F.timestamp_seconds("t"))
    panes = table.groupBy("k", F.window("ts", f"{slide} seconds").start.alias("window_start")).agg(F.sum("n").alias("n"))
    direct = table.groupBy(F.window("ts", f"{size} seconds", f"{slide} seconds").alias("w"), "k").agg(F.sum("n").alias("n"))
    expected = sorted(map(str, direct.select("w.start", "w.end", "k", "n").collect()))
    got = sum_panes(panes, ["k"], ["n"], size, slide).toDF("start", "end", "k", "n")
    assert sorted(map(str, got.collect())) == expected
    with pytest.raises(ValueError):
        sum_panes(panes, ["k"], ["n"], 10, 3)


def test_joins_on_disk_have_one_store_per_partition(spark):
    def joined(ws, *texts):
        """Pairs so far, and stores per partition, after one more file of equal texts on both sides."""
        for side in ("left", "right"):
            spark.createDataFrame([(t,) for t in texts], "value string").write.mode("append").text(ws.sub(side))
        left, right = (read_text_stream(spark, ws.sub(side)) for side in ("left", "right"))
        log = BatchLog(spark, ws.sub("pairs"), left.schema)
        progress = drain_with_batches(left.join(right, "value"), log.write, ws.sub("checkpoint")).lastProgress
        join = progress["stateOperators"][0]
        return log.read().count(), join["numStateStoreInstances"] // join["numShufflePartitions"]

    key = "spark.sql.streaming.stateStore.providerClass"
    old, new = Workspace(spark, "test_join_old"), Workspace(spark, "test_join_new")
    spark.conf.set(key, DISK_STATE[key])
    try:
        assert joined(old, "a", "b") == (2, 4)
    finally:
        spark.conf.unset(key)
    with state_on_disk(spark):
        assert joined(new, "a", "b") == (2, 1)
        assert joined(new, "a") == (5, 1)
        # A stream from before goes on with its four stores.
        assert joined(old, "a") == (5, 4)
    assert all(spark.conf.get(k, None) != v for k, v in DISK_STATE.items())


TXN_SCHEMA = pa.schema([("txn_id", pa.int64()), ("account_id", pa.int64()), ("txn_ts", pa.timestamp("us", tz="UTC")),
                        ("amount", pa.float64())])


def txn(txn_id, second, amount, account=7):
    """A made-up card transaction."""
    return {"txn_id": txn_id, "account_id": account, "txn_ts": pa.scalar((EPOCH_2024 + second) * 10**6, pa.timestamp(
        "us", tz="UTC")).as_py(), "amount": amount}


def test_probe_alerts_over_batches_and_a_restart(spark):
    # The tiny charge of one hour and the large one of the next arrive in different batches.
    folder = stage([[txn(1, 3590, 0.5), txn(3, 100, 0.5)], [txn(2, 3610, 900.0), txn(4, 130, 600.0)]], TXN_SCHEMA)
    ws = Workspace(spark, "test_probes")

    def run():
        stream = read_stream_folder(spark, folder, SCHEMAS["account_txns"], 1)
        return sorted(tuple(r) for r in txns.write_probe_alerts(spark, stream, ws).collect())

    assert run() == [(7, 2, 1), (7, 4, 3)]
    # A delayed transaction of unknown amount stands between the second pair; a new pair begins before the restart.
    more = [txn(5, 110, None), txn(6, 3655, 700.0), txn(7, 3611, 0.2), txn(2, 3610, 900.0)]
    pq.write_table(pa.Table.from_pylist(more, schema=TXN_SCHEMA), f"{folder}/later.parquet")
    assert run() == [(7, 2, 1), (7, 6, 7)]


def test_delayed_tiny_charge_meets_earlier_transactions(spark):
    # The account without an id is an account like any other; transaction 3 has account 8 to itself.
    folder = stage([[txn(2, 130, 900.0), txn(12, 130, 900.0, None), txn(3, 130, 900.0, 8)],
                    [txn(1, 100, 0.5), txn(0, 90, 0.5), txn(11, 100, 0.5, None), txn(2, 130, 900.0)]], TXN_SCHEMA)
    stream = read_stream_folder(spark, folder, SCHEMAS["account_txns"], 1)
    result = txns.write_probe_alerts(spark, stream, Workspace(spark, "test_late_probe"))
    assert sorted((r.txn_id, r.probe_txn_id, r.account_id) for r in result.collect()) == [(2, 1, 7), (12, 11, None)]


def test_only_stretches_with_a_tiny_charge_are_watched(spark):
    amounts = {(7, 1): [0.5, 0.2, 900.0, None], (7, 2): [900.0, 1.0, 0.0, -0.5, float("nan"), None],
               (None, 1): [0.9, 2.0]}
    rows = spark.createDataFrame([(*key, n, x) for key, found in amounts.items() for n, x in enumerate(found)],
                                 "account_id long, stretch long, txn_id long, amount double")
    watched = rows.where("account_id is null or stretch = 1")
    assert sorted(map(str, txns.with_tiny_charge(rows).collect())) == sorted(map(str, watched.collect()))


def test_probe_alerts_equal_sql_in_any_order(spark):
    folder = data_dir("sf0.001")
    staged = stage_table(folder, "account_txns", "amount", 3)
    stream = read_stream_folder(spark, staged, SCHEMAS["account_txns"], 1)
    result = txns.write_probe_alerts(spark, stream, Workspace(spark, "test_probe_order"))
    assert_same_rows(result, job_sql("stream_probe_alerts"), folder)
