"""Order-dependent operators over streams held as tables.

A stream kept as a table has an explicit order column (an offset or a
sequence number). Count windows, running totals, delimiter segments and
watermarks all depend on a prefix of that order within a key.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key in
one task, so a key that holds a third of the rows stalls the job. Every
prefix here is computed in two levels instead:

1. rows are cut into buckets of consecutive order values (``bucket``); the
   in-bucket prefix is a window over ``(key, bucket)``, which spreads a hot
   key over as many tasks as it has buckets;
2. a per-bucket total table, at most one row per ``(key, bucket)``, gets an
   exclusive prefix over buckets and is joined back as the carry-in.

Both levels are plain window and aggregate plans, so Spark spills and
retries them like any other stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed at when the width is derived from the data.
TARGET_BUCKET_ROWS = 1_000_000
# Buckets of one key at most; beyond that they hold more rows each.
MAX_BUCKETS = 10_000


def auto_width(df: DataFrame, order_col: str, target_rows: int | None = None) -> int:
    """A bucket width giving about ``target_rows`` rows per bucket over the whole input.

    The average is over all keys together, so even a key holding every row
    gets about ``target_rows`` rows per bucket on average (bursts of one key
    within a short order range can exceed it). One small aggregate pass over
    the order column.
    """
    target_rows = target_rows or TARGET_BUCKET_ROWS
    row = df.agg(F.count(order_col).alias("n"), F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    if not row["n"]:
        return 1
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, -(-span * target_rows // int(row["n"])))


@dataclass(frozen=True)
class Prefix:
    """One prefix measure: ``name`` = sum or max of ``expr`` over earlier rows."""

    name: str
    expr: Column
    kind: str = "sum"  # "sum" or "max"
    inclusive: bool = True


def bucket_of(order_value: Column, width: int) -> Column:
    return F.floor(order_value / F.lit(width)).cast("bigint")


def with_key_buckets(df: DataFrame, keys: list[str], order_col: str, target_rows: int | None = None,
                     descending: bool = False) -> DataFrame:
    """Add ``_bucket``: ranges of ``order_col`` holding about ``target_rows`` rows of one key.

    Keys with at most ``target_rows`` rows keep a single bucket, so the
    per-bucket total table stays about one row per key plus a few rows per
    hot key. Hot keys are cut at quantiles of their own order values, so stray
    values do not matter; only rows of equal order value stay together. The
    table of cuts has about one number for each ``target_rows`` rows of the
    input, and is broadcast only after a size check. With no keys the whole
    input is one key. ``descending`` numbers buckets for a descending order.
    """
    target = target_rows or TARGET_BUCKET_ROWS
    order = F.col(order_col)
    if not keys:
        bucket = bucket_of(order, auto_width(df, order_col, target))
        return df.withColumn("_bucket", -bucket if descending else bucket)
    from riverbed.operators.joins import broadcast_if_small

    sizes = df.groupBy(*keys).agg(F.count(order_col).alias("_n")).filter(F.col("_n") > target)
    if df.sparkSession.sparkContext.getCheckpointDir():
        sizes = sizes.checkpoint()
    most = sizes.agg(F.max("_n")).first()[0]
    if most is None:
        return df.withColumn("_bucket", F.lit(0).cast("bigint"))
    # Every hot key gets the cuts that the largest one needs; smaller ones then keep every so many of them.
    parts = min(-(-most // target), MAX_BUCKETS)
    cuts = F.percentile_approx(order, [k / parts for k in range(1, parts)], 20 * parts)
    step = F.greatest(F.lit(1), F.floor(F.lit(parts * target) / F.col("_n")))
    hot = df.join(broadcast_if_small(sizes), keys).groupBy(*keys, "_n").agg(cuts.alias("_all")).select(
        *keys, F.filter("_all", lambda _, i: (i + 1) % step == 0).alias("_cuts"))
    if df.sparkSession.sparkContext.getCheckpointDir():
        # written once to the shared checkpoint folder, so both plan branches
        # and the size check read it instead of aggregating the input again
        hot = hot.checkpoint()
    joined = df.join(broadcast_if_small(hot), keys, "left")
    bucket = F.when(F.col("_cuts").isNull(), F.lit(0)).otherwise(_cuts_below(F.col("_cuts"), order, parts)).cast("bigint")
    return joined.withColumn("_bucket", -bucket if descending else bucket).drop("_cuts")


def _cuts_below(cuts: Column, value: Column, at_most: int) -> Column:
    """How many of the sorted ``cuts`` are smaller than ``value``, by binary search."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(at_most.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(cuts, n + step - 1) < value, n + step).otherwise(n))


def prefix_over(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    bucket: Column,
    measures: list[Prefix],
    key_totals: bool = False,
) -> DataFrame:
    """Add one column per measure with its prefix over ``order`` within ``keys``.

    ``bucket`` must not decrease along ``order`` within a key, and key
    columns must not be null. With ``key_totals`` each row also gets
    ``<name>_key_total``, the measure over all rows of its key.
    """
    b = "_bucket"
    df = df.withColumn(b, bucket)
    part = [*keys, b]
    w_in = Window.partitionBy(*part).orderBy(*order)
    by_key = Window.partitionBy(*keys) if keys else Window
    aggs = {"sum": F.sum, "max": F.max}
    for m in measures:
        frame = w_in.rowsBetween(Window.unboundedPreceding, 0 if m.inclusive else -1)
        df = df.withColumn(f"_in_{m.name}", aggs[m.kind](m.expr).over(frame))
    totals = df.groupBy(*part).agg(*[aggs[m.kind](m.expr).alias(f"_tot_{m.name}") for m in measures])
    w_carry = by_key.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    whole_key = Window.partitionBy(*keys) if keys else Window.partitionBy()
    extra = [aggs[m.kind](f"_tot_{m.name}").over(whole_key).alias(f"{m.name}_key_total") for m in measures] if key_totals else []
    carries = totals.select(
        *part, *[aggs[m.kind](f"_tot_{m.name}").over(w_carry).alias(f"_carry_{m.name}") for m in measures], *extra
    )
    df = df.join(carries, part, "left")
    for m in measures:
        inner, carry = F.col(f"_in_{m.name}"), F.col(f"_carry_{m.name}")
        if m.kind == "sum":
            value = F.coalesce(carry, F.lit(0)) + F.coalesce(inner, F.lit(0))
        else:
            value = F.greatest(carry, inner)
        df = df.withColumn(m.name, value)
    drop = [b] + [f"_in_{m.name}" for m in measures] + [f"_carry_{m.name}" for m in measures]

    return df.drop(*drop)


def neighbour_over(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` in the row before (or ``following``) in ``order`` within ``keys``; null at the ends.

    Needs the ``_bucket`` column of ``with_key_buckets``. Only the value at the edge of each bucket is carried to the next one.
    """
    by = [F.col(c).desc() if following else F.col(c) for c in order]
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*by)
    held = F.struct(value.alias("v"))
    last = F.min_by if following else F.max_by
    edges = df.groupBy(*keys, "_bucket").agg(last(held, F.struct(*order)).alias("_edge"))
    buckets = Window.partitionBy(*keys).orderBy(F.col("_bucket").desc() if following else F.col("_bucket"))
    carried = edges.select(*keys, "_bucket", F.lag("_edge").over(buckets).alias("_edge"))
    found = df.withColumn("_in", F.lag(held).over(inside)).join(carried, [*keys, "_bucket"], "left")
    return found.withColumn(name, F.coalesce("_in", "_edge")["v"]).drop("_in", "_edge")


def row_numbers(df: DataFrame, keys: list[str], order_col: str, width: int | None = None, name: str = "rn") -> DataFrame:
    """1-based position of each row in ``order_col`` order within ``keys``."""
    df = df.withColumn("_bucket", bucket_of(F.col(order_col), width)) if width else with_key_buckets(df, keys, order_col)
    return prefix_over(df, keys, [F.col(order_col)], F.col("_bucket"), [Prefix(name, F.lit(1))])


def count_windows(
    df: DataFrame,
    key: str,
    order_col: str,
    value_col: str,
    n: int,
    first_cols: list[str] | None = None,
    width: int | None = None,
) -> DataFrame:
    """Cut each key's rows, in order, into windows of ``n`` rows.

    Returns one row per complete window: key, ``window_no`` (1-based),
    ``value_sum``, and for each of ``first_cols`` the value of the window's
    first row. An incomplete last window gives nothing.
    """
    if n < 1:
        raise ValueError(f"window size must be at least 1, got {n}")
    numbered = row_numbers(df, [key], order_col, width)
    window_no = (F.floor((F.col("rn") - 1) / n) + 1).cast("bigint")
    firsts = [F.min_by(c, order_col).alias(c) for c in (first_cols or [])]
    return (
        numbered.withColumn("window_no", window_no)
        .groupBy(key, "window_no")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum(value_col).cast("bigint").alias("value_sum"), *firsts)
        .filter(F.col("_n") == n)
        .drop("_n")
    )


def running_totals(df: DataFrame, key: str, order_col: str, value_col: str, width: int | None = None) -> DataFrame:
    """The running total of ``value_col`` after each row, per key in order."""
    df = df.withColumn("_bucket", bucket_of(F.col(order_col), width)) if width else with_key_buckets(df, [key], order_col)
    out = prefix_over(df, [key], [F.col(order_col)], F.col("_bucket"), [Prefix("total", F.col(value_col))])
    return out.withColumn("total", F.col("total").cast("bigint"))


def delimiter_segments(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    value_col: str,
    delimiter: int = 1,
    width: int | None = None,
) -> DataFrame:
    """Segments of values closed by a delimiter value, per key (or the whole stream).

    A delimiter closes the values buffered since the previous delimiter. It
    belongs to no segment; an empty buffer and the open tail emit nothing.
    One row per segment: keys, ``closing_seq``, ``size`` and ``text`` (each
    value in decimal followed by one space, in order).
    """
    df = df.withColumn("_bucket", bucket_of(F.col(order_col), width)) if width else with_key_buckets(df, keys, order_col)
    is_delim = (F.col(value_col) == delimiter).cast("int")
    marked = df.withColumn("_d", is_delim)
    counted = prefix_over(marked, keys, [F.col(order_col)], F.col("_bucket"), [Prefix("_c", F.col("_d"))],
                          key_totals=True)
    # Rows after a key's last delimiter form its open tail; they are dropped
    # before any values are gathered, so an endless open segment costs nothing.
    seg = counted.withColumn("_seg", F.col("_c") - F.col("_d")).filter(F.col("_seg") < F.col("_c_key_total"))
    items = F.collect_list(F.when(F.col("_d") == 0, F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v"))))
    text = F.array_join(F.transform(F.array_sort(items), lambda x: F.concat(x["v"].cast("string"), F.lit(" "))), "")
    return (
        seg.groupBy(*keys, "_seg")
        .agg(
            F.max(F.when(F.col("_d") == 1, F.col(order_col))).alias("closing_seq"),
            F.sum(1 - F.col("_d")).cast("int").alias("size"),
            text.alias("text"),
        )
        .filter(F.col("closing_seq").isNotNull() & (F.col("size") > 0))
        .drop("_seg")
    )


def list_positions(df: DataFrame, keys: list[str], order_col: str, width: int | None = None) -> DataFrame:
    """Position in a newest-first list: 0 for the largest ``order_col`` of each key."""
    order = F.col(order_col)
    if width:
        df = df.withColumn("_bucket", -bucket_of(order, width))
    else:
        df = with_key_buckets(df, keys, order_col, descending=True)
    out = prefix_over(df, keys, [order.desc()], F.col("_bucket"), [Prefix("position", F.lit(1))])
    return out.withColumn("position", (F.col("position") - 1).cast("bigint"))


def trailing_watermark(
    df: DataFrame,
    order_col: str,
    time_col: str,
    delay: int,
    width: int | None = None,
    initial_max: int | None = None,
) -> DataFrame:
    """Watermark at each row: largest ``time_col`` of earlier rows minus ``delay``.

    Rows with a null time are dropped first; they neither move nor meet the
    watermark. The first row has a null watermark unless ``initial_max``
    (the largest time of rows before this input) is given.
    """
    timed = df.filter(F.col(time_col).isNotNull())
    width = width or auto_width(timed, order_col)
    out = prefix_over(
        timed, [], [F.col(order_col)], bucket_of(F.col(order_col), width),
        [Prefix("_max_before", F.col(time_col), kind="max", inclusive=False)],
    )
    before = F.col("_max_before")
    if initial_max is not None:
        before = F.greatest(before, F.lit(initial_max).cast("bigint"))
    return out.withColumn("watermark_ms", (before - F.lit(delay)).cast("bigint")).drop("_max_before")


def medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The exact median of whole numbers in ``value`` per ``keys`` as ``median``; the mean of the middle two of an even number.

    Equal values are counted first and ranked by a prefix sum, so no task holds all values of a large group.
    """
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("_times"))
    ranked = prefix_over(with_key_buckets(counted, keys, value), keys, [F.col(value)], F.col("_bucket"), [Prefix("_upto", F.col("_times"))], key_totals=True)

    def at(rank: Column) -> Column:
        return F.max(F.when((rank > F.col("_upto") - F.col("_times")) & (rank <= F.col("_upto")), F.col(value)))

    total = F.col("_upto_key_total")
    return ranked.groupBy(*keys).agg(((at(F.floor((total + 1) / 2)) + at(F.floor(total / 2) + 1)) / 2).alias("median"))
