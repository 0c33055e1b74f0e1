"""Clickstream quality, deduplication and revenue operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.journeys import EVENT_TYPES, normalize_type
from riverbed.operators.ordered import trailing_watermark

# Columns that make two user events copies of each other; the product is
# compared field by field, so a missing product equals one with no fields set.
COPY_COLUMNS = ["user_id", "channel", "event_type", "event_time", "product.product_id", "product.price", "product.amount"]
DAY_MS = 86_400_000
WATERMARK_DELAY_MS = DAY_MS


def epoch_ms_day(ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond value, independent of the session zone.

    Values beyond the date range give a null day instead of failing the job.
    """
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).try_cast("int"))


def timestamp_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_MS * 1000)).cast("int"))


def first_arrivals(events: DataFrame, copy_cols: list[str] = COPY_COLUMNS, offset: str = "event_offset") -> DataFrame:
    """Keep the earliest arrival of each group of copies, all columns unchanged.

    Grouping treats nulls as equal values; the aggregate is partial, so a
    group holding a large share of the rows is reduced before the shuffle.
    The non-key columns are fixed-width, so each is picked with its own
    ``min_by`` and the aggregate stays hash-based.
    """
    cols = events.columns
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(copy_cols)]
    kept = {c.split(".")[0] for c in copy_cols if "." not in c}
    rest = [c for c in cols if c not in kept and c != offset]
    return (
        events.groupBy(*keys)
        .agg(F.min(offset).alias(offset), *[F.min_by(c, offset).alias(c) for c in rest])
        .select(*[F.col(f"_k{copy_cols.index(c)}").alias(c) if c in kept else F.col(c) for c in cols])
    )


def late_events(events: DataFrame, offset: str = "event_offset", time: str = "event_time",
                delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Rows whose event time is below the watermark trailing the max seen so far."""
    marked = trailing_watermark(events, offset, time, delay_ms)
    return marked.filter(F.col(time) < F.col("watermark_ms")).withColumn(
        "lateness_ms", (F.col("watermark_ms") - F.col(time)).cast("bigint")
    )


def late_events_marked(events: DataFrame, offset: str = "event_offset", time: str = "event_time",
                       delay_ms: int = WATERMARK_DELAY_MS, initial_max: int | None = None) -> DataFrame:
    """Every row with a non-null time and its ``watermark_ms``, continuing from ``initial_max``."""
    return trailing_watermark(events, offset, time, delay_ms, initial_max=initial_max)


def quality_flags(events: DataFrame) -> DataFrame:
    """Every event with one boolean column per data rule it may break.

    ``late`` and ``redelivered`` come from joins on the unique arrival
    offset, which spread evenly whatever the key skew.
    """
    etype = normalize_type(F.col("event_type"))
    late = late_events(events).select("event_offset", F.lit(True).alias("late"))
    kept = first_arrivals(events).select("event_offset", F.lit(False).alias("redelivered"))
    return (
        events.join(late, "event_offset", "left")
        .join(kept, "event_offset", "left")
        .select(
            *events.columns,
            F.col("user_id").isNull().alias("null_user_id"),
            F.col("channel").isNull().alias("null_channel"),
            F.col("event_time").isNull().alias("null_event_time"),
            (F.col("event_type").isNull() | ~etype.isin(EVENT_TYPES)).alias("unknown_type"),
            F.coalesce(F.col("late"), F.lit(False)).alias("late"),
            F.coalesce(F.col("redelivered"), F.lit(True)).alias("redelivered"),
        )
    )


QUALITY_ISSUES = ["null_user_id", "null_channel", "null_event_time", "unknown_type", "late", "redelivered"]


def quality_report(flags: DataFrame) -> DataFrame:
    """One row per issue, all of them, with the number of rows having it."""
    counts = flags.agg(*[F.sum(F.col(i).cast("bigint")).alias(i) for i in QUALITY_ISSUES])
    return counts.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).alias("rows")) for i in QUALITY_ISSUES])).alias("r")
    ).select("r.issue", F.col("r.rows").cast("bigint").alias("rows"))


def quality_report_from_quarantine(quarantine: DataFrame) -> DataFrame:
    """The same report counted from the written quarantine, without recomputing the flags."""
    counts = quarantine.groupBy("issue").agg(F.count(F.lit(1)).alias("n"))
    counted = counts.groupBy().pivot("issue", QUALITY_ISSUES).agg(F.first("n"))
    return counted.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("issue"), F.coalesce(F.col(i), F.lit(0)).alias("rows")) for i in QUALITY_ISSUES])).alias("r")
    ).select("r.issue", F.col("r.rows").cast("bigint").alias("rows"))


def quality_quarantine(flags: DataFrame) -> DataFrame:
    """The offending rows, one per (row, issue), tagged with the issue."""
    tags = F.filter(F.array(*[F.when(F.col(i), F.lit(i)) for i in QUALITY_ISSUES]), lambda x: x.isNotNull())
    base = [c for c in flags.columns if c not in QUALITY_ISSUES]
    return flags.select(*base, F.explode(tags).alias("issue"))


def purchases(events: DataFrame) -> DataFrame:
    """Purchase rows with a time, a price and an amount."""
    return events.filter(
        (normalize_type(F.col("event_type")) == "PURCHASE")
        & F.col("event_time").isNotNull()
        & F.col("product.price").isNotNull()
        & F.col("product.amount").isNotNull()
    )


def product_revenue_daily(events: DataFrame) -> DataFrame:
    p = purchases(events)
    return p.groupBy(epoch_ms_day(F.col("event_time")).alias("day"), F.col("product.product_id").alias("product_id")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("product.amount").cast("bigint").alias("units"),
        F.sum(F.col("product.price") * F.col("product.amount")).alias("revenue"),
    )


def top_products_by_revenue(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue; a top-k, not a full sort."""
    rev = purchases(events).groupBy(F.col("product.product_id").alias("product_id")).agg(
        F.sum(F.col("product.price") * F.col("product.amount")).alias("revenue")
    )
    top = rev.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "product_id", "revenue")


def event_delay_daily(events: DataFrame) -> DataFrame:
    received_ms = F.floor(F.unix_micros("received_at") / 1000)
    delay = (received_ms - F.col("event_time")).cast("bigint")
    timed = events.filter(F.col("event_time").isNotNull()).withColumn("delay_ms", delay)
    return timed.groupBy(timestamp_day(F.col("received_at")).alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.sum((F.col("delay_ms") < 0).cast("bigint")).alias("ahead"),
    )


def daily_active_users_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per UTC day of event time."""
    rows = events.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return rows.groupBy(epoch_ms_day(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")
    )


def heavy_users(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Users with at least ``share`` of all rows that have a user id.

    Per-user counts come from one partial aggregation; the total is a
    single number, fetched once and used as a literal threshold.
    """
    rows = events.filter(F.col("user_id").isNotNull())
    total = rows.count()
    per_user = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.filter(F.col("n") >= F.lit(share * total)).select(
        "user_id", F.col("n").cast("double").alias("approx_events")
    )


def tumbling_sum(rows: DataFrame, time_col: str, value: Column, size: str = "5 seconds") -> DataFrame:
    """Unkeyed tumbling-window sum, windows aligned to the epoch."""
    return (
        rows.groupBy(F.window(time_col, size).alias("w"))
        .agg(F.sum(value).cast("bigint").alias("total"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "total")
    )


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows in each physical partition of ``df`` as it is held."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("row_count"))
