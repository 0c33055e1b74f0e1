"""Decoders for the JSON messages that arrive on topics.

A topic row carries the message text in ``value``. Only values that are JSON
objects are decoded; everything else (null, empty, cut short, arrays, bare
scalars) is routed to a quarantine by :func:`split_valid`. Text fields are
read as strings so that a number given as text and a bare number both
survive; number fields are read with their JSON type, so a value of the
wrong kind becomes null in that field only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.parsing import plain_long

# Field names and types of the messages, as the producers write them.
EVENT_MESSAGE_SCHEMA = (
    "userId string, channel string, eventType string, eventTime string, "
    "data struct<productId:int, price:double, amount:int>"
)
ORDER_MESSAGE_SCHEMA = (
    "orderNo string, userId int, goodId bigint, goodsMoney string, realTotalMoney string, "
    "payFrom int, province int"
)
CHANGE_MESSAGE_SCHEMA = (
    "data array<map<string,string>>, database string, table string, type string, isDdl boolean, "
    "es bigint, ts bigint, old array<map<string,string>>"
)
RULE_MESSAGE_SCHEMA = (
    "channel string, registerDate string, historyPurchaseTimes int, maxPurchasePathLength int"
)


def is_json_object(value: Column) -> Column:
    """True when ``value`` is one JSON object and nothing else.

    Spark's JSON functions stop at the end of the first value. As an element
    of a list, an object with text after it no longer parses or counts as two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), value, F.lit(",0]"))) == 2
    return F.coalesce(value.rlike(r"^[ \t\r\n]*\{") & alone & followed, F.lit(False))


def split_valid(messages: DataFrame, value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split messages into (JSON objects, quarantined rest)."""
    ok = is_json_object(F.col(value_col))
    return messages.filter(ok), messages.filter(~ok | ok.isNull())


def decode_events(messages: DataFrame) -> DataFrame:
    """Raw event messages to typed events, one row per JSON-object message.

    ``eventTime`` is kept only when it is an integer or integer text.
    Price and amount are null when absent.
    """
    parsed = F.from_json("value", EVENT_MESSAGE_SCHEMA)
    return (
        messages.filter(is_json_object(F.col("value")))
        .select("*", parsed.alias("_m"))
        .select(
            *[c for c in messages.columns if c != "value"],
            F.col("_m.userId").alias("userId"),
            F.col("_m.channel").alias("channel"),
            F.col("_m.eventType").alias("eventType"),
            plain_long(F.col("_m.eventTime")).alias("eventTime"),
            F.col("_m.data.productId").alias("productId"),
            F.col("_m.data.price").alias("price"),
            F.col("_m.data.amount").alias("amount"),
        )
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Order JSON to typed orders; money rounded half up to two places."""
    parsed = F.from_json("value", ORDER_MESSAGE_SCHEMA)
    return (
        messages.filter(is_json_object(F.col("value")))
        .select("*", parsed.alias("_m"))
        .select(
            *[c for c in messages.columns if c != "value"],
            F.col("_m.orderNo").alias("order_no"),
            F.col("_m.userId").alias("user_id"),
            F.col("_m.goodId").alias("good_id"),
            F.col("_m.goodsMoney").try_cast("decimal(12,2)").alias("goods_money"),
            F.col("_m.realTotalMoney").try_cast("decimal(12,2)").alias("real_total_money"),
            F.col("_m.payFrom").alias("pay_from"),
            F.col("_m.province").alias("province_code"),
        )
    )


def decode_changes(messages: DataFrame) -> DataFrame:
    """Flat change messages to one typed row per message (data kept as a list)."""
    parsed = F.from_json("value", CHANGE_MESSAGE_SCHEMA)
    return (
        messages.filter(is_json_object(F.col("value")))
        .select("*", parsed.alias("_m"))
        .select(
            *[c for c in messages.columns if c != "value"],
            F.col("_m.database").alias("database"),
            F.col("_m.table").alias("table_name"),
            F.col("_m.type").alias("type"),
            F.col("_m.isDdl").alias("is_ddl"),
            F.col("_m.es").alias("es"),
            F.col("_m.ts").alias("ts"),
            F.col("_m.data").alias("data"),
        )
    )


def explode_change_rows(changes: DataFrame, outer: bool = False) -> DataFrame:
    """One row per entry of ``data`` with its 0-based ``pos`` and ``row_image``.

    With ``outer`` a message whose data is null or empty still gives one row
    with null position and image.
    """
    gen = F.posexplode_outer if outer else F.posexplode
    others = [c for c in changes.columns if c != "data"]
    return changes.select(*others, gen("data").alias("pos", "row_image"))


def decode_rules(messages: DataFrame) -> DataFrame:
    """Rule JSON messages to typed channel rules."""
    parsed = F.from_json("value", RULE_MESSAGE_SCHEMA)
    return (
        messages.filter(is_json_object(F.col("value")))
        .select("*", parsed.alias("_m"))
        .select(
            *[c for c in messages.columns if c != "value"],
            F.col("_m.channel").alias("channel"),
            F.col("_m.registerDate").alias("register_date"),
            F.col("_m.historyPurchaseTimes").alias("history_purchase_times"),
            F.col("_m.maxPurchasePathLength").alias("max_purchase_path_length"),
        )
    )


def encode_rules(rules: DataFrame) -> DataFrame:
    """Channel rules as messages of the rule topic, with ``msg_offset`` and ``kafka_ts``; nulls are written."""
    fields = {"channel": "channel", "register_date": "registerDate", "history_purchase_times": "historyPurchaseTimes",
              "max_purchase_path_length": "maxPurchasePathLength"}
    value = F.to_json(F.struct(*[F.col(c).alias(name) for c, name in fields.items()]), {"ignoreNullFields": "false"})
    return rules.select(F.col("rule_offset").alias("msg_offset"), F.col("published_at").alias("kafka_ts"), value.alias("value"))


def encode_json(df: DataFrame, columns: list[str]) -> DataFrame:
    """One ``value`` column holding each row as a JSON object of ``columns``."""
    return df.select(F.to_json(F.struct(*columns)).alias("value"))


def read_topic(spark, servers: str, topic: str, starting_offsets: str = "latest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A broker topic as a stream with the columns the decoders expect.

    New partitions are picked up by the source as they appear. Bounding
    ``max_offsets_per_trigger`` bounds the rows one key can bring to one
    micro-batch of a keyed-state job.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def _message(df: DataFrame) -> DataFrame:
    """The columns of ``df`` that a broker takes: ``value``, and ``key`` if there is one."""
    return df.select(*[c for c in ("key", "value") if c in df.columns])


def write_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str, retries: int = 3, available_now: bool = False):
    """Publish a stream's ``value``, under its ``key`` if it has one, to a broker topic (at least once)."""
    writer = (
        _message(stream).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.retries", str(retries))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def batch_publisher(servers: str, topic: str, retries: int = 3) -> Callable[[DataFrame, int], None]:
    """A function that publishes a micro-batch's ``key`` and ``value`` to a broker topic (at least once)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        _message(batch).write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).option(
            "kafka.retries", str(retries)).save()

    return publish


def read_whole_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """``key`` and ``value`` of all messages that a broker topic holds now."""
    messages = spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic).load()
    return messages.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
