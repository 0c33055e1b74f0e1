"""The purchase tracker on live topics.

Events are held until the watermark has passed their hour. By then no event
that still counts can come before them, so the paths cut from them are final and
an alert never has to be taken back. The watermark trails the largest event time
seen by the allowed lateness; events behind it are ignored.

Held events are files of neighbouring event times, so that reading an hour skips
most of them. Each hour is read once, cut into paths with the usual distributed
plan, and joined to the open path that each user and channel had before. All of a micro-batch's output goes
to folders named by its id, and a one-row progress table, written last, says
which of them count. A stopped tracker goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbed.functions.parsing import plain_long
from riverbed.operators import journeys as jr
from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.ordered import trailing_watermark
from riverbed.sources.topics import EVENT_MESSAGE_SCHEMA, decode_rules, is_json_object, split_valid
from riverbed.streaming.runner import BatchFolder, for_each_batch

LATENESS_MS = 86_400_000
HOUR_MS = 3_600_000
#: Fields of a published message, and of the alert rows that it is made from.
MESSAGE_FIELDS = ["userId", "channel", "purchasePathLength", "eventTypeCounts"]
ALERT_COLUMNS = ["userId", "channel", "path_no", "purchasePathLength", "eventTypeCounts"]
ALERT_SCHEMA = ("userId string, channel string, path_no int, purchasePathLength int, eventTypeCounts map<string,int>, "
                "key string, value string")
KEY = ["userId", "channel"]
HELD_SCHEMA = "userId string, channel string, etype string, eventTime bigint, msg_offset bigint, kafka_ts timestamp, hour bigint"
OPEN = {t: f"open_{t}" for t in jr.EVENT_TYPES}
OPEN_SCHEMA = "userId string, channel string, paths bigint, " + ", ".join(f"{c} bigint" for c in OPEN.values())
RULE_SCHEMA = "msg_offset bigint, kafka_ts timestamp, channel string, max_purchase_path_length int"
PROGRESS_SCHEMA = ("max_time bigint, done_hour bigint, open_paths bigint, rules array<bigint>, "
                   "held array<struct<batch:bigint,last_hour:bigint>>")


def mark_events(messages: DataFrame) -> DataFrame:
    """Decoded event messages with ``valid``: a JSON object with user, channel, type and integer time."""
    parsed = messages.select("*", F.from_json("value", EVENT_MESSAGE_SCHEMA).alias("_m"))
    # The parser above turns a number into text; only text is a user id.
    user_kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json("value"), "$.userId", "variant"))
    time = plain_long(F.col("_m.eventTime"))
    valid = (is_json_object(F.col("value")) & (F.coalesce(user_kind, F.lit("STRING")) == "STRING")
             & F.col("_m.userId").isNotNull() & F.col("_m.channel").isNotNull() & F.col("_m.eventType").isNotNull() & time.isNotNull())
    return parsed.select(
        *messages.columns, F.coalesce(valid, F.lit(False)).alias("valid"), F.col("_m.userId").alias("userId"), F.col("_m.channel").alias("channel"),
        jr.normalize_type(F.col("_m.eventType")).alias("etype"), time.alias("eventTime"), F.col("_m.data.productId").alias("productId"))


class PurchaseTracker:
    """Publishes purchase paths that are longer than their channel's rule allows, while topics go on.

    Everything lies under ``folder``; a tracker on the same folder resumes there.
    Alerts go to the table ``topic`` under it, once each, and to ``publish`` if
    given: a function of alert rows with ``key`` and ``value``, and a number. It may
    be called again with the same rows after a failure; their keys name the path.
    With ``lateness_ms=None`` no event is ever late, and all are held until ``finish``.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness_ms: int | None = LATENESS_MS,
                 publish: Callable[[DataFrame, int], None] | None = None):
        self.spark, self.folder, self.lateness_ms, self.publish = spark, folder.rstrip("/"), lateness_ms, publish
        self.topic, self.quarantine, self.held, self.rules, self.open_paths, self.progress, self.ends = (
            BatchFolder(f"{self.folder}/{n}") for n in ("topic", "quarantine", "held", "rules", "open_paths", "progress", "ends"))

    def start(self, events: DataFrame, rules: DataFrame, available_now: bool = False) -> StreamingQuery:
        """Follow both topics until the returned query is stopped.

        ``events`` is a stream with ``msg_offset``, ``kafka_ts`` (arrival) and
        ``value``, whose offsets grow from one micro-batch to the next; ``rules``
        has the same columns. A rule counts from its arrival time on. Leave the small
        rule stream without a rate limit, so that each micro-batch knows all rules that
        came before its events. Messages that cannot be decoded go to ``quarantine``.
        """
        if last := self._unfinished():
            self._end(last)
        columns = ["msg_offset", "kafka_ts", "value"]
        both = events.select(F.lit("events").alias("source"), *columns).unionByName(rules.select(F.lit("rules").alias("source"), *columns))
        return for_each_batch(both, self._handle, f"{self.folder}/checkpoint", available_now=available_now)

    def finish(self) -> None:
        """Evaluate what is still held, once the topics have ended; events that come later go on from there."""
        last = self.progress.next_id(self.spark) - 1
        if last >= 0:
            self.ends.write(self.spark.range(1), last)
            self._end(last)

    def alerts(self) -> DataFrame:
        """All alerts published so far."""
        return self.topic.read(self.spark, ALERT_SCHEMA).select(*ALERT_COLUMNS)

    # Micro-batch n is written under id 2n, an evaluation at the end of the topics after it under 2n + 1.
    def _last(self, step: int) -> Row:
        for earlier in (step - 1, step - 2):
            if earlier >= 0 and self.progress.has(self.spark, earlier):
                return self.progress.read_batch(self.spark, earlier).first()
        return Row(max_time=None, done_hour=None, open_paths=None, rules=[], held=[])

    def _unfinished(self) -> int | None:
        """The micro-batch after which an evaluation at the end was begun but not completed."""
        last = self.ends.next_id(self.spark) - 1
        return last if last >= 0 and not self.progress.has(self.spark, last + 1) else None

    def _end(self, last: int) -> None:
        if last % 2 == 0:
            before = self.progress.read_batch(self.spark, last).first()
            self._advance(last + 1, before, before["max_time"], before["rules"], before["held"], None)

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        if self.progress.has(self.spark, step):
            return
        last, batch = self._last(step), batch.persist()
        try:
            messages = batch.where("source = 'rules'")
            rules, known = decode_rules(messages).select(*[c.split()[0] for c in RULE_SCHEMA.split(", ")]), last["rules"]
            if not rules.isEmpty():
                self.rules.write(rules, step)
                known = [*known, step]
            marked = mark_events(batch.where("source = 'events'"))
            self.quarantine.write(marked.where("not valid").select(*batch.columns).union(split_valid(messages)[1]), step)
            events = marked.where("valid").drop("value", "source")
            hour = F.floor(F.col("eventTime") / HOUR_MS)
            if self.lateness_ms is None:
                hour = F.lit(0)
            else:
                events = trailing_watermark(events, "msg_offset", "eventTime", self.lateness_ms, initial_max=last["max_time"]).where(
                    "watermark_ms is null or eventTime >= watermark_ms")
            events = events.withColumn("hour", hour.cast("bigint")).where(F.col("etype").isin(jr.EVENT_TYPES))
            self.held.write(events.select(*[c.split()[0] for c in HELD_SCHEMA.split(", ")]).repartitionByRange("hour", "eventTime"), step)
            newest = marked.where("valid").agg(F.max("eventTime")).first()[0]
        finally:
            batch.unpersist()
        max_time = max((t for t in (newest, last["max_time"]) if t is not None), default=None)
        last_hour = self.held.read_some(self.spark, [step], HELD_SCHEMA).agg(F.max("hour")).first()[0]
        held = last["held"] if last_hour is None else [*last["held"], (step, last_hour)]
        due = last["done_hour"]
        if self.lateness_ms is not None and max_time is not None:
            due = (max_time - self.lateness_ms) // HOUR_MS
        self._advance(step, last, max_time, known, held, due, only_before=True)

    def _advance(self, step: int, last: Row, max_time: int | None, rules: list[int], held: list, due: int | None,
                 only_before: bool = False) -> None:
        """Cut what is held, of hours before ``due`` if ``only_before``, and record the new progress."""
        state = last["open_paths"]
        if held and not (only_before and (due is None or due == last["done_hour"])):
            rows = self.held.read_some(self.spark, [b for b, _ in held], HELD_SCHEMA)
            rows = rows.where(F.col("hour") >= last["done_hour"]) if last["done_hour"] is not None else rows
            self._cut(step, rows.where(F.col("hour") < due) if only_before else rows, state, rules)
            state = step
        left = [(b, h) for b, h in held if only_before and (due is None or h >= due)]
        done = due if only_before else last["done_hour"]
        self.progress.write(self.spark.createDataFrame([(max_time, done, state, rules, left)], PROGRESS_SCHEMA), step)
        for batch, _ in set(map(tuple, held)) - set(map(tuple, left)):
            self.held.drop(self.spark, batch)
        if state != last["open_paths"] and last["open_paths"] is not None:
            self.open_paths.drop(self.spark, last["open_paths"])

    def _cut(self, step: int, events: DataFrame, state: int | None, rules: list[int]) -> None:
        """Publish the alerts of paths that ``events`` close, and keep the paths that they leave open."""
        before = self.open_paths.read_some(self.spark, [] if state is None else [state], OPEN_SCHEMA)
        paths = jr.summarize_paths(jr.number_paths(events, *KEY, "eventTime", "msg_offset"), *KEY, "msg_offset", ["kafka_ts"])
        first = F.col("path_no") == 1
        counts = {t: F.col(f"_n_{t}") + F.when(first, F.coalesce(F.col(o), F.lit(0))).otherwise(0) for t, o in OPEN.items()}
        paths = paths.join(before, KEY, "left").select(
            *KEY, (F.col("path_no") + F.coalesce("paths", F.lit(0))).cast("int").alias("path_no"), "closed", "kafka_ts",
            *[c.alias(f"_n_{t}") for t, c in counts.items()]).checkpoint()
        closed = paths.where("closed").withColumn("purchase_path_length", sum(F.col(f"_n_{t}") for t in OPEN).cast("int")).withColumn(
            "eventTypeCounts", jr.type_counts_map({t: F.col(f"_n_{t}") for t in OPEN}))
        intervals = jr.rule_intervals(self.rules.read_some(self.spark, rules, RULE_SCHEMA), published="kafka_ts", offset="msg_offset")
        alerts = jr.path_alerts(closed, broadcast_if_small(intervals), "channel", "kafka_ts").withColumnRenamed(
            "purchase_path_length", "purchasePathLength").select(*ALERT_COLUMNS)
        alerts = alerts.withColumn("key", F.to_json(F.struct(*KEY, "path_no"))).withColumn("value", F.to_json(F.struct(*MESSAGE_FIELDS)))
        self.topic.write(alerts, step)
        if self.publish:
            self.publish(self.topic.read_some(self.spark, [step], ALERT_SCHEMA), step)
        # A path number is one more than the paths closed before it, so the last one tells how many there are.
        left = paths.groupBy(*KEY).agg(
            (F.max("path_no") - F.max((~F.col("closed")).cast("int"))).cast("bigint").alias("paths"),
            *[F.sum(F.when(F.col("closed"), 0).otherwise(F.col(f"_n_{t}"))).alias(o) for t, o in OPEN.items()])
        self.open_paths.write(left.unionByName(before.join(left, KEY, "left_anti")), step)
