"""Jobs over the decoded clickstream table ``user_events``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.operators import customers as cu
from riverbed.operators import events as ev
from riverbed.operators import forecast as fc
from riverbed.operators import journeys as jr
from riverbed.operators import propensity as pm
from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.ordered import list_positions
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

PATH_COLUMNS = ["user_id", "channel", "path_no", "purchase_path_length", "event_type_counts", "closed_offset"]


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_events")


def closed_paths(spark: SparkSession, data_dir: str, closing_cols: list[str] | None = None) -> DataFrame:
    return jr.closed_paths(_events(spark, data_dir), closing_cols=closing_cols)


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed purchase path per user and channel, with per-type counts."""
    return closed_paths(spark, data_dir).select(*PATH_COLUMNS)


def path_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of closed paths of each length."""
    return closed_paths(spark, data_dir).groupBy("purchase_path_length").agg(F.count(F.lit(1)).alias("paths"))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: closed paths, paths through the cart, paths with a removal, mean length."""
    return closed_paths(spark, data_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("paths"),
        F.sum((F.col("_n_ADD_TO_CART") > 0).cast("bigint")).alias("cart_paths"),
        F.sum((F.col("_n_REMOVE_FROM_CART") > 0).cast("bigint")).alias("removed_paths"),
        F.avg("purchase_path_length").alias("avg_length"),
    )


def path_length_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed path length per channel."""
    q = F.percentile_approx("purchase_path_length", [0.5, 0.9, 0.99], accuracy)
    return closed_paths(spark, data_dir).groupBy("channel").agg(q.alias("q")).select(
        "channel", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def open_cart_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, channel) pairs whose open path holds cart additions not yet bought."""
    return jr.open_paths(_events(spark, data_dir)).filter(F.col("adds") > 0)


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = closed_paths(spark, data_dir, closing_cols=["received_at"])
    intervals = broadcast_if_small(jr.rule_intervals(read_table(spark, data_dir, "channel_rules")))
    return jr.path_alerts(paths, intervals, "channel", "received_at")


def purchase_path_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed paths longer than the maximum of the channel rule in force at the purchase."""
    return _alerts(spark, data_dir).select(
        "user_id", "channel", "path_no", "purchase_path_length", "event_type_counts", "max_length"
    )


def alerts_per_rule_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert and distinct-user counts per rule message, to judge a rule change."""
    return _alerts(spark, data_dir).groupBy("rule_offset", "channel", "max_length").agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("user_id").alias("users")
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: closed paths, and how many closed while a rule was in force.

    Only paths with a rule in force can raise an alert, so this shows how
    much of each channel's traffic the rule topic actually covers.
    """
    paths = closed_paths(spark, data_dir, closing_cols=["received_at"])
    intervals = broadcast_if_small(jr.rule_intervals(read_table(spark, data_dir, "channel_rules")))
    ruled = jr.rule_in_force(paths, intervals, "channel", "received_at", how="left")
    return ruled.groupBy("channel").agg(
        F.count(F.lit(1)).alias("paths"),
        F.count("rule_offset").alias("paths_with_rule"),
        F.sum(F.col("rule_offset").isNull().cast("bigint")).alias("paths_without_rule"),
    )


def event_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """First arrival of each distinct event content."""
    return ev.first_arrivals(_events(spark, data_dir))


def event_quality_report(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows breaking each data rule; the offending rows go to a quarantine table."""
    flags = ev.quality_flags(_events(spark, data_dir))
    target = quarantine_path or scratch_path(spark, "event_quality_quarantine")
    ev.quality_quarantine(flags).write.parquet(target)
    return ev.quality_report_from_quarantine(spark.read.parquet(target))


def late_event_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events behind a watermark trailing the largest event time seen by 24 hours."""
    return ev.late_events(_events(spark, data_dir)).select(
        "event_offset", "user_id", "event_time", "watermark_ms", "lateness_ms"
    )


def product_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.product_revenue_daily(_events(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_products_by_revenue(_events(spark, data_dir), 10)


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_active_users_approx(_events(spark, data_dir))


def heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.heavy_users(_events(spark, data_dir), 0.01)


def event_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_delay_daily(_events(spark, data_dir))


def tumbling_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-second tumbling sums of purchased amounts by arrival time."""
    rows = _events(spark, data_dir).filter(F.col("product.amount").isNotNull())
    return ev.tumbling_sum(rows, "received_at", F.col("product.amount"), "5 seconds")


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.partition_counts(_events(spark, data_dir))


def user_event_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's event types as a newest-first list, one row per list entry."""
    rows = _events(spark, data_dir).filter(F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    keyed = rows.select(F.concat(F.lit("user:"), "user_id").alias("list_key"), "event_offset", F.col("event_type").alias("value"))
    return list_positions(keyed, ["list_key"], "event_offset").select("list_key", "position", "value")


def user_visits(spark: SparkSession, data_dir: str, gap_ms: int = cu.VISIT_GAP_MS) -> DataFrame:
    """Each user's visits, separated by half an hour without events, with what happened in them."""
    return cu.visits(_events(spark, data_dir), gap_ms)


def _purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _events(spark, data_dir).where(cu.is_purchase(F.col("event_type")))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products bought by the same user, how many users did so and how far that exceeds chance."""
    return cu.bought_together(_purchases(spark, data_dir).select("user_id", "product.product_id"))


def buyer_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of first purchase, how many of its buyers bought again in each later week."""
    return cu.weekly_retention(_purchases(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str, window_ms: int = cu.WEEK_MS) -> DataFrame:
    """Revenue shared among the channels that buyers were on in the week before, beside what was bought there."""
    return cu.channel_attribution(_events(spark, data_dir), window_ms)


def purchase_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-23T00:00:00+00:00") -> DataFrame:
    """Purchases expected on each channel in every hour of the week from ``cutoff`` on, beside those that came."""
    return fc.hourly_forecast(_purchases(spark, data_dir), int(datetime.fromisoformat(cutoff).timestamp() * 1000))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four groups of users with similar recency, number of purchases and revenue."""
    target = scratch_path(spark, "user_values")
    cu.user_values(_events(spark, data_dir)).write.parquet(target)
    features = {"recency": F.col("recency_days"), "purchases": F.log1p("purchases"), "revenue": F.log1p(F.greatest("revenue", F.lit(0.0)))}
    return cu.segments(spark.read.parquet(target), features)


# DuckDB SQL stating what the jobs above return, over views named like the tables.
def paths_cte(source: str = "user_events") -> str:
    """Path CTEs over any source with user_id, channel, event_type, event_time, event_offset, received_at."""
    return """
WITH e AS (
  SELECT *, upper(trim(event_type)) AS etype FROM """ + source + """
  WHERE user_id IS NOT NULL AND channel IS NOT NULL AND event_time IS NOT NULL
    AND upper(trim(event_type)) IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
), n AS (
  SELECT *, 1 + coalesce(sum(CASE WHEN etype = 'PURCHASE' THEN 1 ELSE 0 END) OVER (
      PARTITION BY user_id, channel ORDER BY event_time, event_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS path_no
  FROM e
), p AS (
  SELECT user_id, channel, path_no, count(*) AS len,
         max(CASE WHEN etype = 'PURCHASE' THEN event_offset END) AS closed_offset,
         max(CASE WHEN etype = 'PURCHASE' THEN received_at END) AS closed_at,
         sum(CASE WHEN etype = 'VIEW_PRODUCT' THEN 1 ELSE 0 END) AS n_view,
         sum(CASE WHEN etype = 'ADD_TO_CART' THEN 1 ELSE 0 END) AS n_add,
         sum(CASE WHEN etype = 'REMOVE_FROM_CART' THEN 1 ELSE 0 END) AS n_remove,
         sum(CASE WHEN etype = 'PURCHASE' THEN 1 ELSE 0 END) AS n_purchase,
         max(event_time) AS last_time
  FROM n GROUP BY user_id, channel, path_no
), closed AS (
  SELECT user_id, channel, CAST(path_no AS INTEGER) AS path_no, CAST(len AS INTEGER) AS purchase_path_length,
         map_from_entries(list_filter([
             {'key': 'VIEW_PRODUCT', 'value': CAST(n_view AS INTEGER)},
             {'key': 'ADD_TO_CART', 'value': CAST(n_add AS INTEGER)},
             {'key': 'REMOVE_FROM_CART', 'value': CAST(n_remove AS INTEGER)},
             {'key': 'PURCHASE', 'value': CAST(n_purchase AS INTEGER)}], lambda x: x.value > 0)) AS event_type_counts,
         closed_offset, closed_at, n_add, n_remove
  FROM p WHERE n_purchase > 0
), r AS (
  SELECT channel AS rule_channel, rule_offset, max_purchase_path_length AS max_length, published_at
  FROM channel_rules WHERE channel IS NOT NULL AND max_purchase_path_length IS NOT NULL
), alerts AS (
  SELECT * FROM (
    SELECT c.*, r.rule_offset, r.max_length,
           row_number() OVER (PARTITION BY c.user_id, c.channel, c.path_no
                              ORDER BY r.published_at DESC, r.rule_offset DESC) AS rn
    FROM closed c JOIN r ON r.rule_channel = c.channel AND r.published_at <= c.closed_at)
  WHERE rn = 1 AND purchase_path_length > max_length
)
"""


_PATHS_CTE = paths_cte()

PURCHASE_PATHS_SQL = _PATHS_CTE + """
SELECT user_id, channel, path_no, purchase_path_length, event_type_counts, closed_offset FROM closed
"""

PATH_LENGTH_HISTOGRAM_SQL = _PATHS_CTE + """
SELECT purchase_path_length, count(*) AS paths FROM closed GROUP BY purchase_path_length
"""

CHANNEL_FUNNEL_SQL = _PATHS_CTE + """
SELECT channel, count(*) AS paths,
       CAST(sum(CASE WHEN n_add > 0 THEN 1 ELSE 0 END) AS BIGINT) AS cart_paths,
       CAST(sum(CASE WHEN n_remove > 0 THEN 1 ELSE 0 END) AS BIGINT) AS removed_paths,
       avg(purchase_path_length) AS avg_length
FROM closed GROUP BY channel
"""

OPEN_CART_PATHS_SQL = _PATHS_CTE + """
, last_path AS (SELECT user_id, channel, max(path_no) AS path_no FROM p GROUP BY user_id, channel)
SELECT p.user_id, p.channel, CAST(p.len AS INTEGER) AS open_length, CAST(p.n_add AS INTEGER) AS adds,
       CAST(p.n_remove AS INTEGER) AS removes, p.last_time AS last_event_time
FROM p JOIN last_path USING (user_id, channel, path_no)
WHERE p.n_purchase = 0 AND p.n_add > 0
"""

PURCHASE_PATH_ALERTS_SQL = _PATHS_CTE + """
SELECT user_id, channel, path_no, purchase_path_length, event_type_counts, max_length FROM alerts
"""

ALERTS_PER_RULE_VERSION_SQL = _PATHS_CTE + """
SELECT rule_offset, channel, max_length, count(*) AS alerts, count(DISTINCT user_id) AS users
FROM alerts GROUP BY rule_offset, channel, max_length
"""

EVENT_DEDUP_REDELIVERED_SQL = """
SELECT event_offset, topic_partition, user_id, channel, event_type, event_time, product, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, channel, event_type, event_time,
                                            product.product_id, product.price, product.amount
                               ORDER BY event_offset) AS rn
  FROM user_events) WHERE rn = 1
"""

_LATE_CTE = """
WITH late AS (
  SELECT event_offset, user_id, event_time, watermark_ms, watermark_ms - event_time AS lateness_ms FROM (
    SELECT *, max(event_time) OVER (ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
              - 86400000 AS watermark_ms
    FROM user_events WHERE event_time IS NOT NULL)
  WHERE event_time < watermark_ms
)
"""

LATE_EVENT_WATERMARK_SQL = _LATE_CTE + "SELECT * FROM late"

EVENT_QUALITY_REPORT_SQL = _LATE_CTE + """
, kept AS (""" + EVENT_DEDUP_REDELIVERED_SQL + """)
SELECT 'null_user_id' AS issue, count(*) AS rows FROM user_events WHERE user_id IS NULL
UNION ALL SELECT 'null_channel', count(*) FROM user_events WHERE channel IS NULL
UNION ALL SELECT 'null_event_time', count(*) FROM user_events WHERE event_time IS NULL
UNION ALL SELECT 'unknown_type', count(*) FROM user_events WHERE event_type IS NULL
   OR upper(trim(event_type)) NOT IN ('VIEW_PRODUCT', 'ADD_TO_CART', 'REMOVE_FROM_CART', 'PURCHASE')
UNION ALL SELECT 'late', count(*) FROM late
UNION ALL SELECT 'redelivered', (SELECT count(*) FROM user_events) - (SELECT count(*) FROM kept)
"""

_PURCHASES = """
FROM user_events WHERE upper(trim(event_type)) = 'PURCHASE' AND event_time IS NOT NULL
  AND product.price IS NOT NULL AND product.amount IS NOT NULL
"""

PRODUCT_REVENUE_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(event_time / 86400000) AS INTEGER) AS day, product.product_id AS product_id,
       count(*) AS purchases, CAST(sum(product.amount) AS BIGINT) AS units,
       sum(product.price * product.amount) AS revenue
""" + _PURCHASES + " GROUP BY 1, 2"

TOP_PRODUCTS_BY_REVENUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue FROM (
  SELECT product.product_id AS product_id, sum(product.price * product.amount) AS revenue
""" + _PURCHASES + """ GROUP BY 1) ORDER BY revenue DESC, product_id LIMIT 10
"""

EVENT_DELAY_DAILY_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(received_at) / 86400000000) AS INTEGER) AS day, channel,
       count(*) AS events, avg(delay_ms) AS avg_delay_ms, max(delay_ms) AS max_delay_ms,
       CAST(sum(CASE WHEN delay_ms < 0 THEN 1 ELSE 0 END) AS BIGINT) AS ahead
FROM (SELECT *, CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) - event_time AS delay_ms
      FROM user_events WHERE event_time IS NOT NULL)
GROUP BY 1, 2
"""

TUMBLING_WINDOW_SUM_SQL = """
SELECT to_timestamp(w * 5) AS window_start, to_timestamp(w * 5 + 5) AS window_end, CAST(sum(product.amount) AS BIGINT) AS total
FROM (SELECT *, CAST(floor(epoch_us(received_at) / 5000000) AS BIGINT) AS w FROM user_events WHERE product.amount IS NOT NULL)
GROUP BY w
"""

USER_EVENT_LISTS_SQL = """
SELECT 'user:' || user_id AS list_key,
       row_number() OVER (PARTITION BY user_id ORDER BY event_offset DESC) - 1 AS position, event_type AS value
FROM user_events WHERE user_id IS NOT NULL AND event_type IS NOT NULL
"""


def split_by_arrival(rows: DataFrame, train_days: int) -> tuple[DataFrame, DataFrame] | None:
    """Rows that arrived in the first ``train_days`` days of the table, and the later ones; nothing if there are no rows."""
    start_us = rows.agg(F.min(F.unix_micros("received_at"))).first()[0]
    if start_us is None:
        return None
    day_us = 86_400_000_000
    split = F.timestamp_micros(F.lit((start_us // day_us + train_days) * day_us))
    return rows.filter(F.col("received_at") < split), rows.filter(F.col("received_at") >= split)


def purchase_propensity_model(spark: SparkSession, data_dir: str, train_days: int = 21,
                              model_path: str | None = None) -> DataFrame:
    """Purchase scores for the events after the first ``train_days`` days of arrival.

    The model is trained on the earlier events, saved under ``model_path``
    (a fresh folder in the checkpoint space by default) together with a
    one-row report of the holdout area under the ROC curve.
    """
    parts = split_by_arrival(pm.labelled_rows(_events(spark, data_dir)), train_days)
    if parts is None:
        return spark.createDataFrame([], "event_offset bigint, score double")
    target = model_path or scratch_path(spark, "purchase_propensity_model")
    scored = pm.fit(parts[0], target).score(parts[1]).select("event_offset", "label", "score")
    scored.write.parquet(f"{target}/scores")
    saved = spark.read.parquet(f"{target}/scores")
    auc = pm.area_under_roc(saved)
    spark.createDataFrame([(auc,)], "holdout_auc double").write.parquet(f"{target}/report")
    return saved.select("event_offset", "score")


USER_VISITS_SQL = """
WITH e AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) < 1800000 THEN 0 ELSE 1 END AS begins
  FROM user_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), v AS (
  SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(event_time) AS visit_start, max(event_time) AS visit_end, count(*) AS events,
       CAST(count(DISTINCT channel) AS INTEGER) AS channels, count(*) FILTER (upper(trim(event_type)) = 'PURCHASE') AS purchases
FROM v GROUP BY user_id, visit
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, product.product_id AS product FROM user_events
  WHERE upper(trim(event_type)) = 'PURCHASE' AND user_id IS NOT NULL AND product.product_id IS NOT NULL
), n AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product AS product_a, y.product AS product_b, count(*) AS buyers,
       count(*) * (SELECT count(DISTINCT user_id) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON x.user_id = y.user_id AND x.product < y.product
JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product
GROUP BY x.product, y.product
"""

BUYER_RETENTION_WEEKLY_SQL = """
WITH b AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', make_timestamp(event_time * 1000)) AS DATE) AS week FROM user_events
  WHERE upper(trim(event_type)) = 'PURCHASE' AND user_id IS NOT NULL AND event_time IS NOT NULL
), f AS (SELECT user_id, min(week) AS first_week FROM b GROUP BY user_id
), c AS (
  SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later, count(*) AS buyers
  FROM b JOIN f USING (user_id) GROUP BY 1, 2)
SELECT first_week, weeks_later, buyers, buyers / first_value(buyers) OVER (PARTITION BY first_week ORDER BY weeks_later) AS share FROM c
"""

CHANNEL_ATTRIBUTION_SQL = """
WITH p AS (
  SELECT event_offset, user_id, event_time, channel, product.price * product.amount AS revenue FROM user_events
  WHERE upper(trim(event_type)) = 'PURCHASE' AND user_id IS NOT NULL AND event_time IS NOT NULL
    AND product.price IS NOT NULL AND product.amount IS NOT NULL
), t AS (
  SELECT DISTINCT p.event_offset, p.channel AS own, p.revenue, e.channel FROM p JOIN user_events e
  ON e.user_id = p.user_id AND e.channel IS NOT NULL AND e.event_time <= p.event_time AND e.event_time > p.event_time - 604800000
), s AS (SELECT *, count(*) OVER (PARTITION BY event_offset) AS n FROM t)
SELECT channel, count(*) AS touched_purchases, sum(revenue / n) AS credited_revenue,
       count(*) FILTER (own = channel) AS own_purchases, coalesce(sum(revenue) FILTER (own = channel), 0) AS own_revenue
FROM s GROUP BY channel
"""
