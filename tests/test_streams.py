"""Streaming forms: equal to the batch forms and SQL, also across micro-batches and restarts."""

from __future__ import annotations

import glob
import os
import uuid

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from riverbed.operators import journeys as jr
from riverbed.operators import ordered as od
from riverbed.plans import clickstream, sequences, streams
from riverbed.session import checkpoint_root
from riverbed.streaming import state as st
from riverbed.streaming.runner import BatchFolder, for_each_batch, run_to_end
from tests.conftest import bag


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(sf001, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def test_stream_sync_equals_batch_sync(spark, sf001):
    from riverbed.plans import replication
    assert bag(streams.incremental_sync(spark, sf001).collect()) == bag(replication.incremental_sync(spark, sf001).collect())
    assert bag(streams.cdc_change_volume(spark, sf001).collect()) == bag(replication.cdc_change_volume(spark, sf001).collect())


def test_rerun_with_same_checkpoint_adds_nothing(spark, sf001):
    run = _fresh(spark, "ingest")
    first = bag(streams.event_topic_ingest(spark, sf001, run_dir=run).collect())
    again = bag(streams.event_topic_ingest(spark, sf001, run_dir=run).collect())
    assert first == again


def test_list_replay_leaves_lists_unchanged(spark, sf001):
    run = _fresh(spark, "lists")
    first = bag(streams.line_list_sink(spark, sf001, run_dir=run).collect())
    store = BatchFolder(f"{run}/lists")
    batch = store.read(spark).filter(F.col("batch_id") == 0).drop("batch_id")
    batch = spark.createDataFrame(batch.collect(), batch.schema)
    store.write(batch, 0)  # the same micro-batch handed to the sink again, as after a retry
    assert len(store._committed(spark)) >= 1
    again = bag(streams.line_list_sink(spark, sf001, run_dir=run).collect())
    assert first == again


def test_tracker_results_published_once_after_restart(spark, sf001):
    run = _fresh(spark, "tracker")
    first = streams.exactly_once_topic_results(spark, sf001, run_dir=run).collect()
    again = streams.exactly_once_topic_results(spark, sf001, run_dir=run).collect()
    assert sorted(r["value"] for r in first) == sorted(r["value"] for r in again)
    assert len({r["key"] for r in again}) == len(again) > 0


class Feed:
    """A folder fed one file per step; each step runs the stream again from its checkpoint."""

    def __init__(self, spark, df, pieces: int, order: str):
        self.spark, self.df, self.order = spark, df, order
        self.root = _fresh(spark, "feed")
        lo, hi = df.agg(F.min(order), F.max(order)).first()
        step = (hi - lo) // pieces + 1
        self.bounds = [(lo + i * step, lo + (i + 1) * step) for i in range(pieces)]

    def stream(self):
        return self.spark.readStream.schema(self.df.schema).parquet(f"{self.root}/in")

    def run(self, build, sink):
        """Feed the pieces one at a time; after each, restart the query from its checkpoint."""
        for i, (a, b) in enumerate(self.bounds):
            piece = self.df.filter((F.col(self.order) >= a) & (F.col(self.order) < b))
            piece.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/in/piece={i:04d}")
            run_to_end(sink(build(self.stream())))


def _collect_sink(spark, root):
    out = BatchFolder(f"{root}/out")
    return out, (lambda s: for_each_batch(s, lambda df, bid: out.write(df, bid), f"{root}/ckpt"))


def test_count_windows_stream_equals_batch_across_restarts(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/class_scores.parquet").filter(F.col("score").isNotNull())
    feed = Feed(spark, scores.select("seq", "class_name", "student", "score"), 4, "seq")
    out, sink = _collect_sink(spark, feed.root)
    feed.run(lambda s: st.count_windows_stream(s, "class_name", "seq", "score", 2, "student"), sink)
    got = bag(out.read(spark).drop("batch_id").select("class_name", "window_no", "value_sum", "first_value").collect())
    want = bag(od.count_windows(scores, "class_name", "seq", "score", 2, ["student"])
               .select("class_name", "window_no", "value_sum", "student").collect())
    assert got == want


def test_running_totals_and_segments_stream_equal_batch(spark, sf001):
    kv = spark.read.parquet(f"{sf001}/keyed_values.parquet").filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    feed = Feed(spark, kv, 3, "seq")
    out, sink = _collect_sink(spark, feed.root)
    feed.run(lambda s: st.running_totals_stream(s, "key", "seq", "value"), sink)
    got = bag(out.read(spark).select("key", "seq", "total").collect())
    assert got == bag(od.running_totals(kv, "key", "seq", "value").select("key", "seq", "total").collect())

    feed2 = Feed(spark, kv, 3, "seq")
    out2, sink2 = _collect_sink(spark, feed2.root)
    feed2.run(lambda s: st.delimiter_segments_stream(s, ["key"], "seq", "value", 1), sink2)
    got2 = bag(out2.read(spark).select("key", "closing_seq", "size", "text").collect())
    assert got2 == bag(od.delimiter_segments(kv, ["key"], "seq", "value", 1).select("key", "closing_seq", "size", "text").collect())


def test_purchase_path_stream_equals_batch_when_keys_arrive_in_order(spark, sf001):
    ev = spark.read.parquet(f"{sf001}/user_events.parquet")
    kept = jr.path_events(ev, "user_id", "channel", "event_type", "event_time")
    # order the arrival by event time so no key's events arrive out of order across micro-batches
    ordered = kept.withColumn("t", F.col("event_time")).select("t", "user_id", "channel", "etype", "event_time",
                                                                 "event_offset", "received_at")
    feed = Feed(spark, ordered, 3, "t")
    out, sink = _collect_sink(spark, feed.root)
    feed.run(lambda s: st.purchase_paths_stream(s, "user_id", "channel", "etype", "event_time", "event_offset", "received_at"), sink)
    got = bag(out.read(spark).select("user_id", "channel", "path_no", "purchase_path_length", "closed_offset").collect())
    want = bag(jr.closed_paths(ev).select("user_id", "channel", "path_no", "purchase_path_length", "closed_offset").collect())
    assert got == want



@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=hs.lists(hs.tuples(hs.integers(0, 2), hs.integers(-3, 3)), min_size=1, max_size=40),
       pieces=hs.integers(1, 4))
def test_count_windows_stream_equals_batch_for_any_cut(spark, values, pieces):
    rows = [(i, f"k{k}", f"s{i}", v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "seq long, class_name string, student string, score long")
    feed = Feed(spark, df, pieces, "seq")
    out, sink = _collect_sink(spark, feed.root)
    feed.run(lambda s: st.count_windows_stream(s, "class_name", "seq", "score", 3, "student"), sink)
    got = bag(out.read(spark, "class_name string, window_no bigint, value_sum bigint, first_value string")
              .select("class_name", "window_no", "value_sum", "first_value").collect())
    want = bag(od.count_windows(df, "class_name", "seq", "score", 3, ["student"], width=5)
               .select("class_name", "window_no", "value_sum", "student").collect())
    assert got == want


def test_tracker_applies_a_changed_rule_from_the_next_micro_batch(spark):
    import datetime
    import json

    root = _fresh(spark, "tracker_rules")
    base = datetime.datetime(2026, 3, 2, 12)
    msg_schema = "msg_offset long, topic_partition int, msg_key string, kafka_ts timestamp, value string"
    rule_schema = ("rule_offset long, published_at timestamp, channel string, register_date string, "
                   "history_purchase_times int, max_purchase_path_length int")

    def events(offset0, types):
        rows = []
        for i, t in enumerate(types):
            off = offset0 + i
            # made-up event messages for the test
            value = json.dumps({"userId": "u1", "channel": "APP", "eventType": t, "eventTime": str(1_000_000 + off)})
            rows.append((off, 0, "u1", base + datetime.timedelta(minutes=off), value))
        return spark.createDataFrame(rows, msg_schema)

    rules_v1 = spark.createDataFrame([(1, base - datetime.timedelta(days=1), "APP", "2018-01-01", 0, 5)], rule_schema)
    events(0, ["VIEW_PRODUCT", "VIEW_PRODUCT", "PURCHASE"]).write.mode("append").parquet(f"{root}/data/event_messages.parquet")
    rules_v1.write.mode("append").parquet(f"{root}/data/channel_rules.parquet")
    run = f"{root}/run"
    first = streams.purchase_tracker(spark, f"{root}/data", run_dir=run).collect()
    assert first == []

    rules_v2 = spark.createDataFrame([(2, base + datetime.timedelta(minutes=5), "APP", "2018-01-01", 0, 1)], rule_schema)
    rules_v2.write.mode("append").parquet(f"{root}/data/channel_rules.parquet")
    events(10, ["VIEW_PRODUCT", "PURCHASE"]).write.mode("append").parquet(f"{root}/data/event_messages.parquet")
    second = bag(streams.purchase_tracker(spark, f"{root}/data", run_dir=run).collect())
    assert second == [("u1", "APP", 2, 2, (("PURCHASE", 1), ("VIEW_PRODUCT", 1)))]


def test_sync_rereads_flows_for_each_micro_batch(spark):
    import datetime
    import json

    root = _fresh(spark, "sync_flows")
    base = datetime.datetime(2026, 3, 2, 12)
    msg_schema = "msg_offset long, topic_partition int, kafka_ts timestamp, value string"
    flow_schema = ("flow_rev long, polled_at timestamp, flow_id int, mode int, database_name string, table_name string, "
                   "hbase_table string, family string, uppercase_qualifier boolean, commit_batch int, row_key string, status int")

    def change(offset, minutes, amt):
        # made-up change messages for the test
        value = json.dumps({"data": [{"id": "1", "amt": amt}], "database": "shop", "table": "orders", "type": "INSERT"})
        return (offset, 0, base + datetime.timedelta(minutes=minutes), value)

    def flow(rev, minutes, status):
        return (rev, base + datetime.timedelta(minutes=minutes), 1, 0, "shop", "orders", "T", "F", True, 10, "id", status)

    data = f"{root}/data"
    spark.createDataFrame([flow(1, 0, 2)], flow_schema).write.mode("append").parquet(f"{data}/sync_flows.parquet")
    spark.createDataFrame([change(0, 1, "5")], msg_schema).write.mode("append").parquet(f"{data}/change_messages.parquet")
    run = f"{root}/run"
    assert bag(streams.incremental_sync(spark, data, run_dir=run).select("qualifier", "value").collect()) == [("AMT", "5"), ("ID", "1")]

    # a new poll pauses the flow; a later change is dropped, an earlier-arriving one still applies
    spark.createDataFrame([flow(2, 10, 1)], flow_schema).write.mode("append").parquet(f"{data}/sync_flows.parquet")
    spark.createDataFrame([change(1, 5, "6"), change(2, 11, "7")], msg_schema).write.mode("append").parquet(
        f"{data}/change_messages.parquet")
    got = bag(streams.incremental_sync(spark, data, run_dir=run).select("qualifier", "value").collect())
    assert got == [("AMT", "6"), ("ID", "1")]


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.count_window_reduce_stream, sequences.count_window_reduce),
    (streams.keyed_avg_every_n_stream, sequences.keyed_avg_every_n),
    (streams.running_sum_stream, sequences.running_sum),
    (streams.delimiter_segments_stream, sequences.delimiter_segments),
    (streams.purchase_paths_stream, clickstream.purchase_paths),
], ids=lambda f: f.__name__)
def test_plan_stream_forms_equal_batch(spark, sf001, stream_job, batch_job):
    assert bag(stream_job(spark, sf001).collect()) == bag(batch_job(spark, sf001).collect())
