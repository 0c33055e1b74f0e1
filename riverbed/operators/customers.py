"""What users do over time: visits, baskets, returning buyers and segments.

Each job first reduces a user's rows before they meet, so that a user with a
large share of all events is no larger than others afterwards.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.operators.joins import broadcast_if_small
from riverbed.operators.journeys import PURCHASE, normalize_type
from riverbed.operators.ordered import Prefix, prefix_over, with_key_buckets

DAY_MS = 86_400_000
WEEK_MS = 7 * DAY_MS
VISIT_GAP_MS = 1_800_000
#: Products of one user that are paired with each other in one task.
BASKET_PART = 500


def is_purchase(event_type: Column) -> Column:
    return F.coalesce(normalize_type(event_type) == PURCHASE, F.lit(False))


def visits(events: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Each user's events cut where ``gap_ms`` or more lie between two of them.

    Events in the same stretch of ``gap_ms`` always belong to one visit, so they
    are summed first; what is left of a user is one row for each stretch.
    Rows without user or time take no part.
    """
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    parts = kept.groupBy("user_id", F.floor(F.col("event_time") / gap_ms).alias("part")).agg(
        F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.count("*").alias("events"),
        F.collect_set("channel").alias("channels"), F.sum(is_purchase(F.col("event_type")).cast("bigint")).alias("purchases"))
    in_order = Window.partitionBy("user_id").orderBy("part")
    begins = F.coalesce(F.col("start") - F.lag("end").over(in_order) >= gap_ms, F.lit(True)).cast("int")
    return parts.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order)).groupBy("user_id", "visit").agg(
        F.min("start").alias("visit_start"), F.max("end").alias("visit_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_set("channels")))).alias("channels"), F.sum("purchases").alias("purchases")).drop("visit")


def bought_together(purchases: DataFrame, user: str = "user_id", product: str = "product_id", part: int = BASKET_PART) -> DataFrame:
    """For every two products that some user bought: how many users bought both, and the lift over chance.

    ``purchases`` may repeat. A user's products are dealt into parts of about
    ``part`` products and paired part by part, so that a user who bought very
    many products is spread over many tasks, each with bounded work.
    """
    bought = purchases.select(F.col(user).alias("user"), F.col(product).alias("product")).dropna().distinct().checkpoint()
    users = bought.select("user").distinct().count()
    sizes = bought.groupBy("user").agg(F.ceil(F.count("*") / part).alias("parts"))
    dealt = bought.join(sizes, "user").groupBy("user", F.pmod(F.xxhash64("product"), "parts").alias("part")).agg(
        F.collect_list("product").alias("products"))
    other = dealt.select("user", F.col("part").alias("other_part"), F.col("products").alias("others"))
    # Equal pairs of parts, such as those of users who bought the same few products, are expanded once.
    pairs = dealt.join(other, "user").where("part <= other_part").select(
        F.array_sort("products").alias("products"), F.array_sort("others").alias("others"), (F.col("part") == F.col("other_part")).alias("same")
    ).groupBy("products", "others", "same").agg(F.count("*").alias("buyers"))
    both = pairs.select("others", "same", "buyers", F.explode("products").alias("one")).select(
        "one", "same", "buyers", F.explode("others").alias("two")).where((F.col("one") < F.col("two")) | (~F.col("same") & (F.col("one") > F.col("two"))))
    counted = both.groupBy(F.least("one", "two").alias("product_a"), F.greatest("one", "two").alias("product_b")).agg(F.sum("buyers").alias("buyers"))
    single = bought.groupBy("product").agg(F.count("*").alias("n"))
    for side in ("product_a", "product_b"):
        counted = counted.join(broadcast_if_small(single.select(F.col("product").alias(side), F.col("n").alias(f"n_{side}"))), side)
    lift = F.col("buyers") * F.lit(float(users)) / (F.col("n_product_a").cast("double") * F.col("n_product_b"))
    return counted.select("product_a", "product_b", "buyers", lift.alias("lift"))


def weekly_retention(purchases: DataFrame) -> DataFrame:
    """How many of the users who first bought in a week bought again in each later one.

    ``purchases`` has ``user_id`` and ``event_time`` in epoch milliseconds. Weeks
    start on Monday, 00:00 UTC.
    """
    # 1970-01-01 was a Thursday, so the week of day 0 began three days before.
    week = F.floor((F.floor(F.col("event_time") / DAY_MS) + 3) / 7)
    active = purchases.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_id").agg(
        F.collect_set(week).alias("weeks"))
    later = active.select(F.array_min("weeks").alias("first"), F.explode("weeks").alias("week")).groupBy(
        "first", (F.col("week") - F.col("first")).cast("int").alias("weeks_later")).agg(F.count("*").alias("buyers"))
    started = F.max(F.when(F.col("weeks_later") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    return later.select(F.date_from_unix_date((F.col("first") * 7 - 3).try_cast("int")).alias("first_week"), "weeks_later", "buyers",
                        (F.col("buyers") / started).alias("share"))


def channel_attribution(events: DataFrame, window_ms: int = WEEK_MS) -> DataFrame:
    """Each purchase's revenue in equal shares for the channels that its user was on less than ``window_ms`` before.

    A channel counts if its last event up to the purchase is recent enough, so a
    purchase is compared with one time for each channel of its user and not with
    all events. Users with very many events are cut into ranges of time.
    """
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    touches = kept.where("channel is not null").select("user_id", "channel", "event_time").distinct()
    bought = kept.where(is_purchase(F.col("event_type")) & F.col("product.price").isNotNull() & F.col("product.amount").isNotNull()).select(
        "user_id", "event_time", "event_offset", F.col("channel").alias("own"), (F.col("product.price") * F.col("product.amount")).alias("revenue"))
    asked = bought.join(touches.select("user_id", "channel").distinct(), "user_id")
    rows = touches.withColumn("touched", F.col("event_time")).unionByName(asked, allowMissingColumns=True)
    # At equal times a touch comes first.
    keys, order = ["user_id", "channel"], [F.col("event_time"), F.col("touched").isNull()]
    found = prefix_over(with_key_buckets(rows, keys, "event_time"), keys, order, F.col("_bucket"), [Prefix("last", F.col("touched"), kind="max")])
    shares = found.where(F.col("event_offset").isNotNull() & (F.col("event_time") - F.col("last") < window_ms)).groupBy("event_offset", "own", "revenue").agg(
        F.collect_set("channel").alias("channels")).select("own", "revenue", F.size("channels").alias("n"), F.explode("channels").alias("channel"))
    own = F.coalesce(F.col("own") == F.col("channel"), F.lit(False))
    return shares.groupBy("channel").agg(
        F.count("*").alias("touched_purchases"), F.sum(F.col("revenue") / F.col("n")).alias("credited_revenue"),
        F.sum(own.cast("bigint")).alias("own_purchases"), F.sum(F.when(own, F.col("revenue")).otherwise(0.0)).alias("own_revenue"))


def user_values(events: DataFrame) -> DataFrame:
    """Days since each user's last event, and the number and revenue of their purchases."""
    kept = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    bought = is_purchase(F.col("event_type"))
    paid = F.coalesce(F.col("product.price") * F.col("product.amount"), F.lit(0.0))
    users = kept.groupBy("user_id").agg(F.max("event_time").alias("last"), F.sum(bought.cast("bigint")).alias("purchases"),
                                        F.sum(F.when(bought, paid).otherwise(0.0)).alias("revenue"))
    newest = kept.agg(F.max("event_time").alias("newest"))
    return users.join(F.broadcast(newest)).select("user_id", ((F.col("newest") - F.col("last")) / DAY_MS).alias("recency_days"), "purchases", "revenue")


def segments(users: DataFrame, features: dict[str, Column], count: int = 4, seeds: range = range(5)) -> DataFrame:
    """``users`` with ``segment``, their group of 0 to ``count`` - 1 by similar ``features``.

    Features are scaled to mean 0 and standard deviation 1; constant ones become
    0. Clustering starts from each of ``seeds``, and the closest result that uses
    all groups is kept; groups are numbered by their centres. With fewer distinct points than groups, each point is its own group.
    """
    moments = users.agg(*[f(c).alias(f"{name}_{part}") for name, c in features.items() for part, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()

    def scaled(name: str, value: Column) -> Column:
        spread = moments[f"{name}_sd"]
        return (value - moments[f"{name}_mean"]) / spread if spread else F.lit(0.0)

    named = {f"_{name}": scaled(name, value) for name, value in features.items()}
    points = VectorAssembler(inputCols=list(named), outputCol="_point").transform(users.select("*", *[c.alias(n) for n, c in named.items()]))
    groups = points.select("_point").distinct().limit(count).count()
    if groups < 2:
        return users.withColumn("segment", F.lit(0))
    fitted = [KMeans(k=groups, seed=seed, maxIter=100, tol=1e-6, featuresCol="_point", predictionCol="_group").fit(points) for seed in seeds]
    # Costs of the same groups differ in their last digits from run to run, as do the groups' numbers.
    best = min(fitted, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), float(f"{m.summary.trainingCost:.9e}")))
    centres = [tuple(c) for c in best.clusterCenters()]
    number = F.get(F.lit([sorted(centres).index(c) for c in centres]), F.col("_group"))
    return best.transform(points).select(*users.columns, number.cast("int").alias("segment"))
