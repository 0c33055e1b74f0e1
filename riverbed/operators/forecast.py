"""Hourly counts of the coming week, forecast from those of the weeks before.

Counts follow the hour of the day, the day of the week and the size of a
channel. Small channels say little about their own rhythm, so they keep to that
of all channels until their own counts are large enough to tell otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
WEEK_HOURS = 168
#: Weeks that a forecast looks back on, and the age in weeks at which a count weighs half.
HISTORY_WEEKS, HALF_LIFE_WEEKS = 8, 4
#: Counts that a channel needs at an hour or on a weekday before its own rhythm weighs as much as the common one.
OWN_RHYTHM = 50.0


def hourly_forecast(rows: DataFrame, cutoff_ms: int) -> DataFrame:
    """``channel``, ``hour_start``, ``forecast`` and ``actual`` for each of the 168 hours from ``cutoff_ms`` on.

    ``rows`` has ``channel``, ``event_time`` in epoch milliseconds and
    ``received_at``. Only rows received before the cutoff bear on the forecast,
    and only channels with such a row have one; ``actual`` counts all rows. A
    channel without counts in the weeks that the forecast looks back on gets 0.
    Rows without channel or time take no part.
    """
    rows = rows.where("channel is not null and event_time is not null")
    first = cutoff_ms // HOUR_MS
    hour = F.floor(F.col("event_time") / HOUR_MS)
    known = F.coalesce(F.col("received_at") < F.timestamp_millis(F.lit(cutoff_ms)), F.lit(False))
    counts = rows.groupBy("channel", hour.alias("hour")).agg(
        F.count("*").alias("n"), F.count_if(known).alias("known"), F.min(F.when(known, F.unix_millis("received_at"))).alias("since")).checkpoint()
    since = counts.agg(F.min("since")).first()[0]
    start = max(first - HISTORY_WEEKS * WEEK_HOURS, first if since is None else since // HOUR_MS)

    def weight(at: Column) -> Column:
        return F.pow(F.lit(0.5), (first - at) / (HALF_LIFE_WEEKS * WEEK_HOURS))

    # Every hour from the cutoff on stands for the earlier ones of the same weekday and hour.
    ahead = F.pmod(F.col("hour") - first, F.lit(WEEK_HOURS)).alias("ahead")
    past = counts.where((F.col("known") > 0) & (F.col("hour") >= start) & (F.col("hour") < first))
    held = past.groupBy("channel", ahead).agg(F.sum(F.col("known") * weight(F.col("hour"))).alias("held"))
    hours = rows.sparkSession.range(start, first).withColumnRenamed("id", "hour").groupBy(ahead).agg(F.sum(weight(F.col("hour"))).alias("seen"))
    week = counts.where("known > 0").select("channel").distinct().withColumn("ahead", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(WEEK_HOURS - 1).cast("bigint"))))
    week = week.join(held, ["channel", "ahead"], "left").join(F.broadcast(hours), "ahead", "left").fillna(0.0, ["held", "seen"])
    week = week.withColumn("of_day", F.pmod(F.col("ahead") + first, F.lit(24))).withColumn("day", F.floor((F.pmod(F.lit(first), F.lit(24)) + F.col("ahead")) / 24) % 7)

    # Rates of all channels together: 24 rows.
    common = held.groupBy(F.pmod(F.col("ahead") + first, F.lit(24)).alias("of_day")).agg(F.sum("held").alias("all_held"))
    exposed = hours.groupBy(F.pmod(F.col("ahead") + first, F.lit(24)).alias("of_day")).agg(F.sum("seen").alias("all_seen"))
    rates = common.join(exposed, "of_day").select("of_day", (F.col("all_held") / F.col("all_seen")).alias("rate"), F.sum("all_held").over(Window.partitionBy()).alias("total"))
    share = F.sum("held").over(Window.partitionBy("channel")) / F.col("total")
    week = week.join(F.broadcast(rates), "of_day", "left").withColumn("forecast", F.coalesce(F.col("rate") * share, F.lit(0.0)))
    for rhythm in ("of_day", "day"):
        same = Window.partitionBy("channel", rhythm)
        own = (F.sum("held").over(same) + OWN_RHYTHM) / (F.sum(F.col("forecast") * F.col("seen")).over(same) + OWN_RHYTHM)
        week = week.withColumn("forecast", F.col("forecast") * own)

    came = counts.where((F.col("hour") >= first) & (F.col("hour") < first + WEEK_HOURS)).select("channel", (F.col("hour") - first).alias("ahead"), "n")
    return week.join(came, ["channel", "ahead"], "left").select(
        "channel", F.timestamp_millis((F.col("ahead") + first) * HOUR_MS).alias("hour_start"), "forecast", F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
