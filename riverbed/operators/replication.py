"""Change-capture routing and the wide-column cell table.

Flows (the sync configuration) are polled as whole snapshots; each poll is
the whole truth until the next one. A change is routed by the poll in force
at its arrival time, to the flow whose database and table equal the
change's exactly (the highest flow id if several). Only running flows
(status 2) replicate.

Cells are ``(target, row_key, family, qualifier, value)`` plus a write
order. The current cell table is the last write per address, computed with
a partial ``max_by`` aggregation, so a hot address is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbed.functions.rowkeys import row_key_or_fail
from riverbed.operators.ordered import Prefix, medians, neighbour_over, prefix_over, with_key_buckets
from riverbed.sources.topics import decode_changes, explode_change_rows

RUNNING = 2
FLOW_COLUMNS = ["flow_id", "mode", "database_name", "table_name", "hbase_table", "family",
                "uppercase_qualifier", "commit_batch", "row_key", "status"]
CELL_ADDRESS = ["target", "row_key", "family", "qualifier"]


def latest_poll(flows: DataFrame, polled: str = "polled_at") -> DataFrame:
    """The rows of the latest poll."""
    last = flows.agg(F.max(polled).alias("_last"))
    return flows.join(last, flows[polled] == last["_last"]).drop("_last")


def latest_per_key(rows: DataFrame, key: list[str], order: str) -> DataFrame:
    """The row with the largest ``order`` per key, all columns unchanged."""
    cols = rows.columns
    return rows.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def flow_routes(flows: DataFrame) -> DataFrame:
    """Routing table: per source table, the chosen flow and the time from one poll to another that it holds for.

    Consecutive polls with the same flow are one row, so the table grows with
    the changes to the configuration and not with the number of polls.
    """
    polls = flows.select("polled_at").distinct()
    in_order = Window.orderBy("polled_at")
    intervals = polls.select(
        F.col("polled_at").alias("poll_from"), F.lead("polled_at").over(in_order).alias("poll_to"),
        F.lag("polled_at").over(in_order).alias("_previous"),
    )
    chosen = flows.groupBy("polled_at", "database_name", "table_name").agg(
        F.max_by(F.struct(*FLOW_COLUMNS), "flow_id").alias("flow")
    )
    names = {"database_name": "flow_database", "table_name": "flow_table"}
    table = ["database_name", "table_name"]
    by_table = Window.partitionBy(*table).orderBy("poll_from")
    same = F.lag("flow").over(by_table).eqNullSafe(F.col("flow")) & F.lag("poll_from").over(by_table).eqNullSafe(F.col("_previous"))
    held = chosen.join(intervals, chosen.polled_at == intervals.poll_from).withColumn("_new", F.when(same, 0).otherwise(1))
    merged = held.withColumn("_run", F.sum("_new").over(by_table)).groupBy(*table, "_run").agg(
        F.max_by("poll_to", "poll_from").alias("poll_to"), F.min("poll_from").alias("poll_from"), F.first("flow").alias("flow"))
    return merged.select(
        "poll_from", "poll_to", *[F.col(f"flow.{c}").alias(names.get(c, c)) for c in FLOW_COLUMNS]
    )


def route_changes(changes: DataFrame, routes: DataFrame, at: str = "kafka_ts") -> DataFrame:
    """Pair each decoded change with the running flow in force at ``at``."""
    cond = (
        (F.col("database") == F.col("flow_database"))
        & (F.col("table_name") == F.col("flow_table"))
        & (F.col(at) >= F.col("poll_from"))
        & (F.col("poll_to").isNull() | (F.col(at) < F.col("poll_to")))
    )
    routed = changes.join(routes, cond, "inner").filter(F.col("status") == RUNNING)
    return routed.drop("poll_from", "poll_to", "flow_database", "flow_table")


def route_outcomes(changes: DataFrame, routes: DataFrame, at: str = "kafka_ts") -> DataFrame:
    """Every decoded change with its routing outcome: ``routed``, ``no_flow`` or ``flow_not_running``."""
    cond = (
        (F.col("database") == F.col("flow_database"))
        & (F.col("table_name") == F.col("flow_table"))
        & (F.col(at) >= F.col("poll_from"))
        & (F.col("poll_to").isNull() | (F.col(at) < F.col("poll_to")))
    )
    joined = changes.join(routes.select("flow_database", "flow_table", "poll_from", "poll_to", "flow_id", "status"), cond, "left")
    outcome = (
        F.when(F.col("flow_id").isNull(), F.lit("no_flow"))
        .when(F.col("status") == RUNNING, F.lit("routed"))
        .otherwise(F.lit("flow_not_running"))
    )
    return joined.withColumn("outcome", outcome).drop("flow_database", "flow_table", "poll_from", "poll_to")


def insert_rows(routed: DataFrame) -> DataFrame:
    """Row images of routed INSERT changes (type compared ignoring case)."""
    inserts = routed.filter(F.upper("type") == "INSERT")
    return explode_change_rows(inserts)


def rows_to_cells(rows: DataFrame, version: list[str]) -> DataFrame:
    """One cell per non-null column of each row image, with a write order.

    Expects ``row_image``, ``row_key`` (the flow's key spec), ``hbase_table``,
    ``family`` and ``uppercase_qualifier`` columns.
    """
    keyed = rows.withColumn("_key", row_key_or_fail(F.col("row_image"), F.col("row_key")))
    cells = keyed.select(
        F.col("hbase_table").alias("target"),
        F.col("_key").alias("row_key"),
        "family",
        "uppercase_qualifier",
        F.struct(*version).alias("version"),
        F.explode("row_image").alias("qualifier", "value"),
    ).filter(F.col("value").isNotNull())
    return cells.select(
        "target", "row_key", "family",
        F.when(F.col("uppercase_qualifier"), F.upper("qualifier")).otherwise(F.col("qualifier")).alias("qualifier"),
        "value", "version",
    )


def current_cells(cell_log: DataFrame) -> DataFrame:
    """Last write per cell address."""
    return cell_log.groupBy(*CELL_ADDRESS).agg(F.max_by("value", "version").alias("value"))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell whose row key is in ``keys`` (column ``row_key``)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def sync_cells(change_messages: DataFrame, flows: DataFrame) -> DataFrame:
    """Cell writes of the insert-only sync, each with its (offset, position) order."""
    routed = route_changes(decode_changes(change_messages), flow_routes(flows))
    rows = insert_rows(routed)
    return rows_to_cells(rows, [F.col("msg_offset").alias("offset"), F.col("pos")])


SOURCE_ROW = ["database", "table_name", "id"]


def row_changes(changes: DataFrame) -> DataFrame:
    """One row for each entry of an insert, update or delete that has an ``id``, with its kind as ``op``."""
    acting = changes.withColumn("op", F.upper("type")).filter(F.col("op").isin("INSERT", "UPDATE", "DELETE"))
    return explode_change_rows(acting).withColumn("id", F.col("row_image")["id"]).filter(F.col("id").isNotNull())


def merge_row_images(changes: DataFrame) -> DataFrame:
    """Current row per (database, table, id) from inserts, updates and deletes, with the ``version`` that set it."""
    last = row_changes(changes).withColumn("version", F.struct(F.col("msg_offset").alias("offset"), "pos")).groupBy(*SOURCE_ROW).agg(
        F.max_by(F.struct("op", "row_image", "version"), "version").alias("_last"))
    return last.filter(F.col("_last.op") != "DELETE").select(*SOURCE_ROW, "_last.row_image", "_last.version")


def row_history(changes: DataFrame, at: str = "kafka_ts") -> DataFrame:
    """Every version of every source row, with the time it was valid.

    A change that leaves the row as it is opens no version; a delete only closes
    the one in force. Since equal neighbours are one version, a change's direct
    predecessor tells what is in force. Keys with very many changes are cut into
    ranges of offsets, with one row carried from each range to the next.
    """
    key, order = ["_key"], ["msg_offset", "pos"]
    rows = row_changes(changes).select(
        F.struct(*SOURCE_ROW).alias("_key"), "msg_offset", "pos", F.col(at).alias("valid_from"), "row_image",
        # Maps cannot be compared; their sorted entries can. A deleted row has none.
        F.when(F.col("op") != "DELETE", F.array_sort(F.map_entries("row_image"))).alias("_held"))
    rows = neighbour_over(with_key_buckets(rows, key, "msg_offset"), key, order, F.col("_held"), "_before")
    # What is left changes the row: versions that open, and deletes that close one.
    rows = rows.filter(~F.col("_held").eqNullSafe(F.col("_before"))).drop("_before")
    rows = neighbour_over(rows, key, order, F.col("valid_from"), "valid_to", following=True)
    opens = F.col("_held").isNotNull()
    numbered = prefix_over(rows, key, [F.col(c) for c in order], F.col("_bucket"), [Prefix("version", opens.cast("int"))])
    return numbered.filter(opens).select(*[F.col("_key")[c].alias(c) for c in SOURCE_ROW], F.col("version").cast("int"), "row_image", "valid_from", "valid_to")


def status_stays(changes: DataFrame, database: str = "shop", table: str = "orders", at: str = "kafka_ts") -> DataFrame:
    """How often rows of a table went from one status to the next, and how long they had stayed.

    A stay lasts until a change gives the row another status or deletes it. Rows
    still there end ``open``, without a time.
    """
    key, order = ["id"], ["msg_offset", "pos"]
    status = F.when(F.col("op") != "DELETE", F.coalesce(F.upper(F.try_element_at("row_image", F.lit("status"))), F.lit("unknown")))
    rows = row_changes(changes.where((F.col("database") == database) & (F.col("table_name") == table))).select(
        *key, *order, F.unix_micros(at).alias("at"), status.alias("status"))
    rows = neighbour_over(with_key_buckets(rows, key, "msg_offset"), key, order, F.col("status"), "before")
    rows = rows.where(~F.col("status").eqNullSafe(F.col("before")))
    rows = neighbour_over(rows, key, order, F.struct("status", "at"), "after", following=True)
    stays = rows.where("status is not null").select(
        "status", F.when(F.col("after").isNull(), "open").otherwise(F.coalesce("after.status", F.lit("deleted"))).alias("next_status"),
        (F.col("after.at") - F.col("at")).alias("micros")).checkpoint()
    pair, hour = ["status", "next_status"], F.lit(3_600_000_000)
    middle = medians(stays.where("micros is not null"), pair, "micros")
    return stays.groupBy(*pair).agg(F.count("*").alias("stays"), (F.mean("micros") / hour).alias("mean_hours")).join(middle, pair, "left").select(
        *pair, "stays", "mean_hours", (F.col("median") / hour).alias("median_hours"))


def current_flows(flows: DataFrame) -> DataFrame:
    """The running flow of each source table in the latest poll; the highest id decides if there are several."""
    chosen = latest_poll(flows).groupBy("database_name", "table_name").agg(F.max_by(F.struct(*FLOW_COLUMNS), "flow_id").alias("flow"))
    return chosen.select("flow.*").filter(F.col("status") == RUNNING)


def wanted_cells(rows: DataFrame, flows: DataFrame) -> DataFrame:
    """The cells that ``rows`` of ``merge_row_images`` should have under ``current_flows``; the row changed last wins a cell."""
    routed = rows.join(flows, (F.col("database") == F.col("database_name")) & (rows["table_name"] == flows["table_name"])).drop(flows["table_name"])
    return rows_to_cells(routed, ["version.offset", "version.pos"])


def cell_repairs(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """One row for each cell in which ``held`` writes differ from ``wanted`` ones, with the ``action`` that mends it.

    Both are cell writes with a ``version``, of which the last counts.
    ``put`` writes ``value``; ``delete`` removes a cell that nothing wants.
    """
    both = wanted.withColumn("_wanted", F.lit(True)).unionByName(held.withColumn("_wanted", F.lit(False)))

    def last(side: Column) -> Column:
        return F.max_by("value", F.when(side, F.col("version")))

    cells = both.groupBy(*CELL_ADDRESS).agg(last(F.col("_wanted")).alias("value"), last(~F.col("_wanted")).alias("held_value"))
    action = F.when(F.col("value").isNull(), "delete").otherwise("put")
    return cells.filter(~F.col("value").eqNullSafe(F.col("held_value"))).select(*CELL_ADDRESS, action.alias("action"), "value", "held_value")


def snapshot_cells(goods: DataFrame, key: str = "goods_id", family: str = "F") -> DataFrame:
    """Goods rows as cells: plain id key, case-kept qualifiers, null columns skipped."""
    columns = {
        "goodsName": F.col("goods_name"),
        "sellingPrice": F.col("selling_price").cast("decimal(12,2)").cast("string"),
        "goodsStock": F.col("goods_stock").cast("string"),
        "appraiseNum": F.col("appraise_num").cast("string"),
    }
    entries = F.array(*[F.struct(F.lit(q).alias("qualifier"), v.alias("value")) for q, v in columns.items()])
    return goods.select(F.col(key).cast("string").alias("row_key"), F.explode(entries).alias("c")).select(
        "row_key", F.lit(family).alias("family"), "c.qualifier", "c.value"
    ).filter(F.col("value").isNotNull())


def goods_row_images(goods: DataFrame) -> DataFrame:
    """Goods rows as text row images keyed like change rows (``id`` = goods id)."""
    image = F.create_map(
        F.lit("id"), F.col("goods_id").cast("string"),
        F.lit("goods_name"), F.col("goods_name"),
        F.lit("selling_price"), F.col("selling_price").cast("decimal(12,2)").cast("string"),
        F.lit("goods_stock"), F.col("goods_stock").cast("string"),
        F.lit("appraise_num"), F.col("appraise_num").cast("string"),
    )
    return goods.select(F.col("goods_id"), image.alias("row_image"))
