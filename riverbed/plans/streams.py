"""Streaming jobs: topics and tables read as streams, run until the input is consumed.

Every job keeps its checkpoint and output under one run folder (a fresh one
under ``spark.checkpoint.dir`` unless ``run_dir`` is given). Calling a job
again with the same ``run_dir`` resumes from the checkpoint: consumed input
is not read again and keyed state carries on. Sinks keep one committed
folder per micro-batch id, so a replayed micro-batch is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.text import split_words_lower
from riverbed.operators import events as ev
from riverbed.operators import journeys as jr
from riverbed.operators import propensity as pm
from riverbed.operators import replication as rp
from riverbed.operators import text as tx
from riverbed.operators.joins import broadcast_if_small, one_per_key
from riverbed.plans import orders as orders_plan
from riverbed.plans.clickstream import paths_cte, split_by_arrival
from riverbed.session import scratch_path
from riverbed.sources.cells import CellTable
from riverbed.sources.tables import read_table, stream_table
from riverbed.sources.topics import (
    decode_changes,
    decode_events,
    decode_orders,
    encode_rules,
    is_json_object,
    read_whole_topic,
    write_topic,
)
from riverbed.streaming import state as st
from riverbed.streaming.replica import LiveReplica
from riverbed.streaming.runner import BatchFolder, append_files, for_each_batch, run_to_end
from riverbed.streaming.tracker import ALERT_COLUMNS, ALERT_SCHEMA, PurchaseTracker, mark_events


def _run_dir(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir.rstrip("/") if run_dir else scratch_path(spark, "streams", job)


def _windowed_partials(spark: SparkSession, stream: DataFrame, run: str, partial, name: str) -> BatchFolder:
    """Run ``partial`` (batch -> partial aggregate) on every micro-batch into a batch folder."""
    out = BatchFolder(f"{run}/partials")
    run_to_end(for_each_batch(stream, lambda df, bid: out.write(partial(df), bid), f"{run}/checkpoint", name))
    return out


def windowed_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming lower-case word counts per hour of arrival over both text streams."""
    run = _run_dir(spark, "windowed_word_count", run_dir)

    def partial(batch: DataFrame) -> DataFrame:
        toks = tx.words(batch, split_words_lower(F.col("line")), keep=[F.window("received_at", "1 hour").start.alias("window_start")])
        return tx.word_counts(toks, ["window_start"])

    parts = _windowed_partials(spark, stream_table(spark, data_dir, "text_lines"), run, partial, None)
    schema = "window_start timestamp, word string, count bigint"
    return parts.read(spark, schema).groupBy("window_start", "word").agg(F.sum("count").alias("count"))


def province_revenue_hourly(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming order count and paid total per hour of arrival and province."""
    run = _run_dir(spark, "province_revenue_hourly", run_dir)
    labels = broadcast_if_small(one_per_key(read_table(spark, data_dir, "provinces"), "province_code", "province_name"))

    def partial(batch: DataFrame) -> DataFrame:
        orders = decode_orders(batch)
        named = orders.join(labels, orders.province_code == labels.province_code, "left")
        return named.groupBy(F.window("kafka_ts", "1 hour").start.alias("window_start"), F.col("province_name").alias("province")).agg(
            F.count(F.lit(1)).alias("orders"), F.sum("real_total_money").alias("revenue"))

    parts = _windowed_partials(spark, stream_table(spark, data_dir, "order_messages"), run, partial, None)
    schema = "window_start timestamp, province string, orders bigint, revenue decimal(22,2)"
    return parts.read(spark, schema).groupBy("window_start", "province").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(22,2)").alias("revenue"))


def order_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None, jdbc_url: str | None = None,
                 jdbc_table: str = "orders", batch_size: int = 1000) -> DataFrame:
    """Stream the order topic into an orders table: decoded, typed, province names filled in.

    With ``jdbc_url`` each micro-batch is appended to ``jdbc_table`` in
    insert batches of ``batch_size``, writing only the seven order columns so
    the database fills in the order id and creation time; that append is at
    least once. Without it the rows go to a Parquet table kept once per
    micro-batch id, which is returned.
    """
    from riverbed.sources import jdbc

    run = _run_dir(spark, "order_ingest", run_dir)
    labels = broadcast_if_small(one_per_key(read_table(spark, data_dir, "provinces"), "province_code", "province_name"))
    table = BatchFolder(f"{run}/orders")

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = decode_orders(batch)
        named = orders.join(labels, orders.province_code == labels.province_code, "left").select(
            *[c for c in orders_plan.ORDER_COLUMNS if c != "province"], F.col("province_name").alias("province"))
        if jdbc_url:
            jdbc.append_stream_batch(named, batch_id, jdbc_url, jdbc_table, batch_size)
        else:
            table.write(named, batch_id)

    run_to_end(for_each_batch(stream_table(spark, data_dir, "order_messages"), handle, f"{run}/checkpoint"))
    if jdbc_url:
        return jdbc.read_table(spark, jdbc_url, jdbc_table)
    schema = ("order_no string, user_id int, good_id bigint, goods_money decimal(12,2), real_total_money decimal(12,2), "
              "pay_from int, province string")
    return table.read(spark, schema).select(*orders_plan.ORDER_COLUMNS)


def cdc_change_volume(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming count of change messages per minute, source table and type."""
    from riverbed.plans.replication import change_volume

    run = _run_dir(spark, "cdc_change_volume", run_dir)
    parts = _windowed_partials(spark, stream_table(spark, data_dir, "change_messages"), run,
                               lambda b: change_volume(decode_changes(b)), None)
    schema = "window_start timestamp, database string, table_name string, type string, messages bigint, entries bigint"
    return parts.read(spark, schema).groupBy("window_start", "database", "table_name", "type").agg(
        F.sum("messages").alias("messages"), F.sum("entries").alias("entries"))


def hourly_event_type_counts(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Streaming events per hour of event time and type, without rows behind the 24-hour watermark.

    The watermark at a row trails the largest event time of all earlier rows,
    in arrival order; the largest time seen so far is carried from one
    micro-batch to the next in a one-row-per-batch folder, of which only the
    newest is read.
    """
    run = _run_dir(spark, "hourly_event_type_counts", run_dir)
    counts = BatchFolder(f"{run}/partials")
    carry = BatchFolder(f"{run}/max_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        prev = carry.read_batch(spark, batch_id - 1).first()["max_time"] if batch_id else None
        timed = batch.filter(F.col("event_time").isNotNull())
        marked = ev.late_events_marked(timed, initial_max=prev)
        kept = marked.filter(F.col("watermark_ms").isNull() | (F.col("event_time") >= F.col("watermark_ms")))
        typed = kept.withColumn("etype", jr.normalize_type(F.col("event_type"))).filter(F.col("etype").isNotNull())
        hour_ms = F.floor(F.col("event_time") / 3_600_000) * 3_600_000
        # times outside the timestamp range get no window rather than failing the batch
        hour = F.when(F.abs(hour_ms) < F.lit(8_000_000_000_000_000), F.timestamp_millis(hour_ms))
        counts.write(typed.groupBy(hour.alias("window_start"), F.col("etype").alias("event_type")).agg(
            F.count(F.lit(1)).alias("events")), batch_id)
        top = timed.agg(F.max("event_time").alias("m")).first()["m"]
        best = max(x for x in (prev, top) if x is not None) if (prev is not None or top is not None) else None
        carry.write(spark.createDataFrame([(best,)], "max_time bigint"), batch_id)

    run_to_end(for_each_batch(stream_table(spark, data_dir, "user_events"), handle, f"{run}/checkpoint"))
    return counts.read(spark, "window_start timestamp, event_type string, events bigint").groupBy(
        "window_start", "event_type").agg(F.sum("events").alias("events"))


def event_topic_ingest(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Decode the raw event topic as a stream; bad messages go to a quarantine folder."""
    run = _run_dir(spark, "event_topic_ingest", run_dir)
    table, quarantine = BatchFolder(f"{run}/events"), BatchFolder(f"{run}/quarantine")
    cols = ["msg_offset", "userId", "channel", "eventType", "eventTime", "productId", "price", "amount"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = is_json_object(F.col("value"))
        quarantine.write(batch.filter(~ok | ok.isNull()).select("msg_offset", "topic_partition", "kafka_ts", "value"), batch_id)
        table.write(decode_events(batch).select(*cols), batch_id)

    run_to_end(for_each_batch(stream_table(spark, data_dir, "event_messages"), handle, f"{run}/checkpoint"))
    schema = ("msg_offset bigint, userId string, channel string, eventType string, eventTime bigint, "
              "productId int, price double, amount int")
    return table.read(spark, schema).select(*cols)


def text_topic_publish(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       servers: str | None = None, topic: str = "text-lines") -> DataFrame:
    """Publish every non-null line as one message; returns the topic content.

    With ``servers`` the lines go to ``topic`` on that broker; otherwise to a message folder.
    """
    run = _run_dir(spark, "text_topic_publish", run_dir)
    lines = stream_table(spark, data_dir, "text_lines").filter(F.col("line").isNotNull()).select(F.col("line").alias("value"))
    if servers:
        run_to_end(write_topic(lines, servers, topic, f"{run}/checkpoint", available_now=True))
        return read_whole_topic(spark, servers, topic).select("value")
    run_to_end(append_files(lines, f"{run}/topic", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/topic")


def streaming_word_count(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running total per word occurrence over both text streams, written as '(word,total)' lines.

    ``max_files_per_trigger`` bounds a micro-batch, and with it the rows of
    one word that meet in one task.
    """
    run = _run_dir(spark, "streaming_word_count", run_dir)
    a = stream_table(spark, data_dir, "text_lines", max_files_per_trigger).filter(F.col("stream") == "a")
    b = stream_table(spark, data_dir, "text_lines", max_files_per_trigger).filter(F.col("stream") == "b")
    merged = a.unionByName(b)
    totals = st.word_totals_stream(tx.words(merged, split_words_lower(F.col("line"))))
    lines = totals.select(F.format_string("(%s,%d)", "word", "total").alias("value"))
    run_to_end(append_files(lines, f"{run}/out", f"{run}/checkpoint", fmt="text"))
    parsed = spark.read.text(f"{run}/out").select(F.regexp_extract("value", r"^\((.*),(\d+)\)$", 1).alias("word"),
                                                  F.regexp_extract("value", r"^\((.*),(\d+)\)$", 2).cast("bigint").alias("total"))
    return parsed


def user_event_lists(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-user newest-first lists of event types, fed from the event stream."""
    from riverbed.streaming.lists import KeyedListStore

    run = _run_dir(spark, "user_event_lists", run_dir)
    store = KeyedListStore(f"{run}/lists", "event_offset")
    rows = stream_table(spark, data_dir, "user_events").filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    pushes = rows.select(F.concat(F.lit("user:"), "user_id").alias("list_key"), F.col("event_type").alias("value"), "event_offset")
    run_to_end(for_each_batch(pushes, store.push_batch, f"{run}/checkpoint"))
    return store.lists(spark)


def line_list_sink(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Every text line pushed onto one newest-first list, fed from the line stream."""
    from riverbed.plans.sequences import LINE_LIST_KEY
    from riverbed.streaming.lists import KeyedListStore

    run = _run_dir(spark, "line_list_sink", run_dir)
    store = KeyedListStore(f"{run}/lists", "line_offset")
    rows = stream_table(spark, data_dir, "text_lines").filter(F.col("line").isNotNull())
    pushes = rows.select(F.lit(LINE_LIST_KEY).alias("list_key"), F.col("line").alias("value"), "line_offset")
    run_to_end(for_each_batch(pushes, store.push_batch, f"{run}/checkpoint"))
    return store.lists(spark)


def run_purchase_tracker(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> BatchFolder:
    """Evaluated purchase paths longer than their channel rule, published as JSON.

    Events of any lateness take part, so they are held until both topics are
    consumed and then cut into paths; results do not depend on how the topics
    are cut into micro-batches. A later call with the same ``run_dir`` goes on
    with the open paths. ``max_files_per_trigger`` bounds a micro-batch.
    """
    tracker = PurchaseTracker(spark, _run_dir(spark, "purchase_tracker", run_dir), lateness_ms=None)
    rules = encode_rules(stream_table(spark, data_dir, "channel_rules"))
    run_to_end(tracker.start(stream_table(spark, data_dir, "event_messages", max_files_per_trigger), rules, available_now=True))
    tracker.finish()
    return tracker.topic


def purchase_tracker(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The tracker's published results as typed rows."""
    topic = run_purchase_tracker(spark, data_dir, run_dir)
    return topic.read(spark, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def exactly_once_topic_results(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The output topic of the tracker: one JSON message per result, whatever the replays.

    Each micro-batch's results are kept once per batch id, so a batch
    retried after a failure, or re-run after a restart, is published once.
    """
    topic = run_purchase_tracker(spark, data_dir, run_dir)
    return topic.read(spark, ALERT_SCHEMA).select("batch_id", "key", "value")


def score_live_events(messages: DataFrame, model_path: str, run: str, available_now: bool = False) -> tuple[StreamingQuery, BatchFolder]:
    """Score each valid event of a topic for the chance of a purchase, with the model saved under ``model_path``.

    Returns the running query and the table of ``msg_offset`` and ``score`` that it writes.
    """
    model, scores = pm.load(messages.sparkSession, model_path), BatchFolder(f"{run}/scores")

    def score(batch: DataFrame, batch_id: int) -> None:
        events = mark_events(batch).where(F.col("valid") & F.col("etype").isin(jr.EVENT_TYPES)).select(
            "msg_offset", "channel", F.col("userId").alias("user_id"), F.col("eventTime").alias("event_time"),
            F.struct(F.col("productId").alias("product_id")).alias("product"))
        features = events.select("msg_offset", *[c.alias(n) for n, c in pm.feature_columns().items()])
        scores.write(model.score(features).select("msg_offset", "score"), batch_id)

    return for_each_batch(messages, score, f"{run}/checkpoint", available_now=available_now), scores


def purchase_propensity_scoring(spark: SparkSession, data_dir: str, run_dir: str | None = None, model_path: str | None = None,
                                train_days: int = 21) -> DataFrame:
    """Purchase chance of every event message as it arrives.

    Uses the model saved under ``model_path``. Without one, a model is first
    trained on the clickstream's first ``train_days`` days and saved.
    """
    run = _run_dir(spark, "purchase_propensity_scoring", run_dir)
    if model_path is None:
        model_path = scratch_path(spark, "purchase_propensity_model")
        parts = split_by_arrival(pm.labelled_rows(read_table(spark, data_dir, "user_events")), train_days)
        if parts is None:
            raise ValueError("no events to train on")
        pm.fit(parts[0], model_path)
    query, scores = score_live_events(stream_table(spark, data_dir, "event_messages"), model_path, run, available_now=True)
    run_to_end(query)
    return scores.read(spark, "msg_offset bigint, score double").select("msg_offset", "score")


def processing_time_window_sum(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Five-second tumbling sums of purchased amounts on the wall-clock time rows are handled.

    Every micro-batch is stamped with the time it is processed; results
    depend on when the job runs and cannot be replayed.
    """
    run = _run_dir(spark, "processing_time_window_sum", run_dir)

    def partial(batch: DataFrame) -> DataFrame:
        rows = batch.filter(F.col("product.amount").isNotNull()).withColumn("processed_at", F.current_timestamp())
        return ev.tumbling_sum(rows, "processed_at", F.col("product.amount"), "5 seconds")

    parts = _windowed_partials(spark, stream_table(spark, data_dir, "user_events"), run, partial, None)
    return parts.read(spark, "window_start timestamp, window_end timestamp, total bigint").groupBy(
        "window_start", "window_end").agg(F.sum("total").alias("total"))


CELL_COLUMNS = ["target", "row_key", "family", "qualifier", "value"]


def run_incremental_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                         refresh_seconds: float = 0.0) -> str:
    """Replicate inserts from the change topic into a cell log, one micro-batch at a time.

    The flow table is read again for a micro-batch when the last read is
    older than ``refresh_seconds`` (0: every micro-batch), and every read
    is logged. Undecodable messages go to a quarantine.
    """
    import time as _time

    run = _run_dir(spark, "incremental_sync", run_dir)
    cells, quarantine, polls = CellTable(f"{run}/cells"), BatchFolder(f"{run}/quarantine"), BatchFolder(f"{run}/polls")
    cache: dict[str, object] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = _time.time()
        if "routes" not in cache or now - cache["read_at"] >= refresh_seconds:
            if "routes" in cache:
                cache["routes"].unpersist()
            flows = read_table(spark, data_dir, "sync_flows")
            routes = rp.flow_routes(flows).cache()
            cache.update(routes=routes, read_at=now)
            summary = flows.agg(F.count(F.lit(1)).alias("flow_rows"), F.max("polled_at").alias("latest_poll"))
            polls.write(summary.select(F.lit(batch_id).cast("bigint").alias("read_for_batch"),
                                       F.current_timestamp().alias("read_at"), "flow_rows", "latest_poll"), batch_id)
        ok = is_json_object(F.col("value"))
        quarantine.write(batch.filter(~ok | ok.isNull()), batch_id)
        routed = rp.route_changes(decode_changes(batch), broadcast_if_small(cache["routes"]))
        writes = rp.rows_to_cells(rp.insert_rows(routed), [F.col("msg_offset").alias("offset"), F.col("pos")])
        cells.put(writes, batch_id)

    try:
        run_to_end(for_each_batch(stream_table(spark, data_dir, "change_messages"), handle, f"{run}/checkpoint"))
    finally:
        if "routes" in cache:
            cache["routes"].unpersist()
    return run


def incremental_sync(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Current cell view (last write per cell) after streaming the change topic."""
    run = run_incremental_sync(spark, data_dir, run_dir)
    return CellTable(f"{run}/cells").current(spark).select(*CELL_COLUMNS)


def live_replication(spark: SparkSession, data_dir: str, run_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cells of all replicated tables after inserts, updates and deletes of the whole change topic."""
    replica = LiveReplica(spark, _run_dir(spark, "live_replication", run_dir), lambda: read_table(spark, data_dir, "sync_flows"))
    run_to_end(replica.start(stream_table(spark, data_dir, "change_messages", max_files_per_trigger), available_now=True))
    return replica.cells()


def live_flow_polling(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                      refresh_seconds: float = 60.0) -> DataFrame:
    """The flow-table reads made while the change stream was replicated, one row per read."""
    run = run_incremental_sync(spark, data_dir, run_dir, refresh_seconds=refresh_seconds)
    return BatchFolder(f"{run}/polls").read(
        spark, "read_for_batch bigint, read_at timestamp, flow_rows bigint, latest_poll timestamp").drop("batch_id")


# DuckDB SQL stating what the jobs above return, over views named like the tables.
_EVENT_MESSAGES = """
SELECT msg_offset, kafka_ts, value->>'$.userId' AS user_id, value->>'$.channel' AS channel,
       value->>'$.eventType' AS event_type,
       CASE WHEN regexp_full_match(value->>'$.eventTime', '-?[0-9]+') THEN TRY_CAST(value->>'$.eventTime' AS BIGINT) END AS event_time,
       CASE WHEN json_type(value, '$.data.productId') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value->>'$.data.productId' AS INTEGER) END AS product_id,
       CASE WHEN json_type(value, '$.data.price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(value->>'$.data.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(value, '$.data.amount') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(value->>'$.data.amount' AS INTEGER) END AS amount
FROM event_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

EVENT_TOPIC_INGEST_SQL = """
SELECT msg_offset, user_id AS userId, channel, event_type AS eventType, event_time AS eventTime,
       product_id AS productId, price, amount FROM (""" + _EVENT_MESSAGES + ")"

PURCHASE_TRACKER_SQL = paths_cte("(SELECT msg_offset AS event_offset, kafka_ts AS received_at, user_id, channel, "
                                 "event_type, event_time FROM (" + _EVENT_MESSAGES + "))") + """
SELECT user_id AS userId, channel, path_no, purchase_path_length AS purchasePathLength,
       event_type_counts AS eventTypeCounts FROM alerts
"""

HOURLY_EVENT_TYPE_COUNTS_SQL = """
WITH w AS (
  SELECT *, max(event_time) OVER (ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 86400000 AS wm
  FROM user_events WHERE event_time IS NOT NULL)
SELECT to_timestamp(CAST(floor(event_time / 3600000) AS BIGINT) * 3600) AS window_start,
       upper(trim(event_type)) AS event_type, count(*) AS events
FROM w WHERE (wm IS NULL OR event_time >= wm) AND event_type IS NOT NULL
GROUP BY 1, 2
"""

PROVINCE_REVENUE_HOURLY_SQL = orders_plan.ORDERS_CTE + """
SELECT to_timestamp(CAST(floor(epoch_us(kafka_ts) / 3600000000) AS BIGINT) * 3600) AS window_start, province,
       count(*) AS orders, CAST(sum(real_total_money) AS DECIMAL(22, 2)) AS revenue
FROM d GROUP BY 1, 2
"""

TEXT_TOPIC_PUBLISH_SQL = "SELECT line AS value FROM text_lines WHERE line IS NOT NULL"


def _stateful_to_files(spark: SparkSession, job: str, run_dir: str | None, results: DataFrame) -> DataFrame:
    run = _run_dir(spark, job, run_dir)
    run_to_end(append_files(results, f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(results.schema).parquet(f"{run}/out")


def count_window_reduce_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                               n: int = 2, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming count windows of class scores; partial windows wait in state across micro-batches."""
    scores = stream_table(spark, data_dir, "class_scores", max_files_per_trigger).filter(F.col("score").isNotNull())
    out = st.count_windows_stream(scores, "class_name", "seq", "score", n, "student")
    out = out.select("class_name", "window_no", F.col("first_value").alias("student"), F.col("value_sum").alias("score_sum"))
    return _stateful_to_files(spark, "count_window_reduce", run_dir, out)


def keyed_avg_every_n_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                             n: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming integer mean of every n values per key; count and sum wait in state."""
    rows = stream_table(spark, data_dir, "keyed_values", max_files_per_trigger).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    out = st.count_windows_stream(rows, "key", "seq", "value", n)
    out = out.select("key", F.col("window_no").alias("group_no"), F.expr(f"value_sum div {n}").cast("bigint").alias("avg_value"))
    return _stateful_to_files(spark, "keyed_avg_every_n", run_dir, out)


def running_sum_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming running total per key, one output row per input row."""
    rows = stream_table(spark, data_dir, "keyed_values", max_files_per_trigger).filter(
        F.col("key").isNotNull() & F.col("value").isNotNull())
    return _stateful_to_files(spark, "running_sum", run_dir, st.running_totals_stream(rows, "key", "seq", "value"))


def delimiter_segments_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None, keyed: bool = False,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming delimiter segments; the open buffer waits in state across stops and restarts."""
    rows = stream_table(spark, data_dir, "keyed_values", max_files_per_trigger).filter(F.col("value").isNotNull())
    if keyed:
        rows = rows.filter(F.col("key").isNotNull())
    out = st.delimiter_segments_stream(rows, ["key"] if keyed else [], "seq", "value", 1)
    return _stateful_to_files(spark, "keyed_delimiter_segments" if keyed else "delimiter_segments", run_dir, out)


def purchase_paths_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming closed purchase paths; state is the path number and per-type counts per user and channel."""
    ev = stream_table(spark, data_dir, "user_events", max_files_per_trigger)
    kept = jr.path_events(ev, "user_id", "channel", "event_type", "event_time")
    paths = st.purchase_paths_stream(kept, "user_id", "channel", "etype", "event_time", "event_offset", "received_at")
    counts = jr.type_counts_map({t: F.col(c) for t, c in zip(jr.EVENT_TYPES, ["n_view", "n_add", "n_remove", "n_purchase"])})
    out = paths.select("user_id", "channel", "path_no", "purchase_path_length", counts.alias("event_type_counts"), "closed_offset")
    return _stateful_to_files(spark, "purchase_paths", run_dir, out)
