"""Purchase paths: a user's events per channel, cut after each purchase.

A path is the run of a (user, channel)'s events, ordered by event time and
then arrival offset, up to and including a purchase. The path number of an
event is one plus the number of purchases before it, so paths follow from a
prefix count and one aggregation; no event list is ever gathered per user.
The events after the last purchase form the open path.

Rules (one per channel, several versions over time) are matched to a path
by the time its purchase arrived: each version is valid from its publish
time until the next version of that channel, and a path takes the version
whose interval holds that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.ordered import Prefix, bucket_of, prefix_over, with_key_buckets

# The event types a path counts.
EVENT_TYPES = ["VIEW_PRODUCT", "ADD_TO_CART", "REMOVE_FROM_CART", "PURCHASE"]
PURCHASE = "PURCHASE"


def normalize_type(col: Column) -> Column:
    return F.upper(F.trim(col))


def path_events(events: DataFrame, user: str, channel: str, type_: str, time: str) -> DataFrame:
    """Keep events that can belong to a path; adds ``etype`` (normalized type)."""
    return events.withColumn("etype", normalize_type(F.col(type_))).filter(
        F.col(user).isNotNull()
        & F.col(channel).isNotNull()
        & F.col(time).isNotNull()
        & F.col("etype").isin(EVENT_TYPES)
    )


def number_paths(events: DataFrame, user: str, channel: str, time: str, offset: str,
                 width_ms: int | None = None) -> DataFrame:
    """Adds ``path_no``: 1 + purchases before the event in (time, offset) order.

    Buckets are ranges of event time; by default only (user, channel) keys
    with more than about a million events are cut, each into ranges of
    about a million events.
    """
    if width_ms:
        events = events.withColumn("_bucket", bucket_of(F.col(time), width_ms))
    else:
        events = with_key_buckets(events, [user, channel], time)
    is_purchase = (F.col("etype") == PURCHASE).cast("int")
    numbered = prefix_over(
        events, [user, channel], [F.col(time), F.col(offset)], F.col("_bucket"),
        [Prefix("_purchases_before", is_purchase, inclusive=False)],
    )
    return numbered.withColumn("path_no", (F.col("_purchases_before") + 1).cast("int")).drop("_purchases_before")


def type_counts_map(counts: dict[str, Column]) -> Column:
    """A map from event type to count, holding only the types that occur."""
    entries = F.array(*[F.struct(F.lit(t).alias("key"), c.cast("int").alias("value")) for t, c in counts.items()])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0))


def summarize_paths(numbered: DataFrame, user: str, channel: str, offset: str,
                    closing_cols: list[str] | None = None) -> DataFrame:
    """One row per path with its length, per-type counts and closing event.

    ``closed`` tells whether the path ended with a purchase; for closed
    paths ``closed_offset`` and each of ``closing_cols`` come from the
    purchase event.
    """
    is_p = F.col("etype") == PURCHASE
    per_type = {t: F.sum((F.col("etype") == t).cast("int")) for t in EVENT_TYPES}
    closing = [F.max_by(F.when(is_p, F.col(c)), F.when(is_p, F.col(offset))).alias(c) for c in (closing_cols or [])]
    return (
        numbered.groupBy(user, channel, "path_no")
        .agg(
            F.count(F.lit(1)).cast("int").alias("purchase_path_length"),
            *[v.alias(f"_n_{t}") for t, v in per_type.items()],
            F.max(F.when(is_p, F.col(offset))).alias("closed_offset"),
            *closing,
        )
        .withColumn("closed", F.col(f"_n_{PURCHASE}") > 0)
        .withColumn("event_type_counts", type_counts_map({t: F.col(f"_n_{t}") for t in EVENT_TYPES}))
    )


def closed_paths(events: DataFrame, user: str = "user_id", channel: str = "channel", type_: str = "event_type",
                 time: str = "event_time", offset: str = "event_offset",
                 closing_cols: list[str] | None = None) -> DataFrame:
    """All closed purchase paths with per-type counts (``_n_<TYPE>`` columns kept)."""
    kept = path_events(events, user, channel, type_, time)
    summary = summarize_paths(number_paths(kept, user, channel, time, offset), user, channel, offset, closing_cols)
    return summary.filter("closed").drop("closed")


def open_paths(events: DataFrame, user: str = "user_id", channel: str = "channel", type_: str = "event_type",
               time: str = "event_time", offset: str = "event_offset") -> DataFrame:
    """The open path of each (user, channel): its events after the last purchase.

    Paths are summarized first and only the last one per (user, channel) is
    kept, so no event-level join or per-user window is needed. Keys whose
    last path is closed have an empty open path and give no row.
    """
    kept = path_events(events, user, channel, type_, time)
    numbered = number_paths(kept, user, channel, time, offset)
    per_path = numbered.groupBy(user, channel, "path_no").agg(
        F.count(F.lit(1)).cast("int").alias("open_length"),
        F.sum((F.col("etype") == "ADD_TO_CART").cast("int")).cast("int").alias("adds"),
        F.sum((F.col("etype") == "REMOVE_FROM_CART").cast("int")).cast("int").alias("removes"),
        F.sum((F.col("etype") == PURCHASE).cast("int")).alias("purchases"),
        F.max(time).alias("last_event_time"),
    )
    fields = ["open_length", "adds", "removes", "purchases", "last_event_time"]
    last = per_path.groupBy(user, channel).agg(*[F.max_by(f, "path_no").alias(f) for f in fields])
    return last.filter(F.col("purchases") == 0).select(user, channel, *[f for f in fields if f != "purchases"])


def rule_intervals(rules: DataFrame, channel: str = "channel", published: str = "published_at",
                   offset: str = "rule_offset", max_len: str = "max_purchase_path_length") -> DataFrame:
    """Validity interval of every rule version: [valid_from, valid_to) per channel.

    Versions with a null channel or a null maximum are never in force. The
    rule table is small, so the per-channel window runs on a tiny input.
    """
    usable = rules.filter(F.col(channel).isNotNull() & F.col(max_len).isNotNull())
    w = Window.partitionBy(channel).orderBy(published, offset)
    return usable.select(
        F.col(channel).alias("rule_channel"),
        F.col(offset).alias("rule_offset"),
        F.col(max_len).alias("max_length"),
        F.col(published).alias("valid_from"),
        F.lead(published).over(w).alias("valid_to"),
    )


def rule_in_force(paths: DataFrame, intervals: DataFrame, channel: str, at: str, how: str = "inner") -> DataFrame:
    """Attach the rule version in force at time ``at`` for each path's channel.

    With ``how="left"`` paths without a rule in force are kept with null rule columns.
    """
    cond = (
        (F.col(channel) == F.col("rule_channel"))
        & (F.col(at) >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    )
    return paths.join(intervals, cond, how).drop("rule_channel", "valid_from", "valid_to")


def path_alerts(paths: DataFrame, intervals: DataFrame, channel: str, at: str) -> DataFrame:
    """Closed paths strictly longer than the maximum of the rule in force."""
    return rule_in_force(paths, intervals, channel, at).filter(F.col("purchase_path_length") > F.col("max_length"))
