"""Jobs over the change topic, the flow configuration and the goods snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.parsing import require
from riverbed.operators import joins as jn
from riverbed.operators import replication as rp
from riverbed.session import scratch_path
from riverbed.sources.cells import CellTable
from riverbed.sources.tables import read_table
from riverbed.sources.topics import decode_changes, explode_change_rows, split_valid

CELL_COLUMNS = ["target", "row_key", "family", "qualifier", "value"]
SNAPSHOT_FAMILY = "F"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_messages")


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_changes(_messages(spark, data_dir))


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return jn.broadcast_if_small(rp.flow_routes(read_table(spark, data_dir, "sync_flows")))


def change_topic_decode(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed change rows, one per data entry; undecodable messages go to a quarantine."""
    good, bad = split_valid(_messages(spark, data_dir))
    bad.write.parquet(quarantine_path or scratch_path(spark, "change_quarantine"))
    rows = explode_change_rows(decode_changes(good), outer=True)
    return rows.select("msg_offset", F.col("pos").cast("int").alias("pos"), "database", "table_name", "type", "is_ddl", "row_image")


def change_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: message count, mean and largest log-to-topic lag."""
    c = _changes(spark, data_dir).filter(F.col("es").isNotNull() & F.col("ts").isNotNull())
    lag = (F.col("ts") - F.col("es")).cast("bigint")
    return c.withColumn("lag_ms", lag).groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("messages"), F.avg("lag_ms").alias("avg_lag_ms"), F.max("lag_ms").alias("max_lag_ms")
    )


def change_volume(changes: DataFrame) -> DataFrame:
    entries = F.when(F.col("data").isNull(), F.lit(0)).otherwise(F.size("data"))
    return changes.groupBy(
        F.window("kafka_ts", "1 minute").start.alias("window_start"), "database", "table_name", F.upper("type").alias("type")
    ).agg(F.count(F.lit(1)).alias("messages"), F.sum(entries).cast("bigint").alias("entries"))


def cdc_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages and data entries per minute of arrival, source table and type."""
    return change_volume(_changes(spark, data_dir))


def routed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.route_changes(_changes(spark, data_dir), _routes(spark, data_dir))


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change paired with the running flow for its table at arrival time."""
    return routed_changes(spark, data_dir).select("msg_offset", "database", "table_name", "type", "flow_id", "hbase_table")


def cdc_route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: change messages routed, dropped for lack of a flow, and dropped
    because the flow in force was not running; a check on the sync configuration."""
    out = rp.route_outcomes(_changes(spark, data_dir), _routes(spark, data_dir))
    return out.groupBy("database", "table_name").agg(
        F.count(F.lit(1)).alias("messages"),
        *[F.sum((F.col("outcome") == o).cast("bigint")).alias(o) for o in ["routed", "no_flow", "flow_not_running"]],
    )


def salted_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salted row key of every routed row image, from its flow's key columns."""
    rows = explode_change_rows(routed_changes(spark, data_dir))
    rows = rows.filter(require(F.col("row_key").isNotNull(), F.concat(F.lit("flow has no row key spec: "),
                                                                     F.col("flow_id").cast("string"))))
    key = rp.row_key_or_fail(F.col("row_image"), F.col("row_key"))
    return rows.select("msg_offset", F.col("pos").cast("int").alias("pos"), key.alias("row_key"))


def flow_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flows of the latest poll, each poll being the whole truth."""
    return rp.latest_poll(read_table(spark, data_dir, "sync_flows")).select(*rp.FLOW_COLUMNS)


def rule_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest rule message per channel."""
    rules = read_table(spark, data_dir, "channel_rules").filter(F.col("channel").isNotNull())
    out = rp.latest_per_key(rules, ["channel"], "rule_offset")
    return out.select("channel", "rule_offset", "published_at", "register_date", "history_purchase_times", "max_purchase_path_length")


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final cells of the insert-only sync over the whole change topic."""
    writes = rp.rows_to_cells(rp.insert_rows(routed_changes(spark, data_dir)), [F.col("msg_offset").alias("offset"), F.col("pos")])
    return rp.current_cells(writes).select(*CELL_COLUMNS)


def _snapshot_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods rows between the key bounds, read as range slices of the key."""
    goods = read_table(spark, data_dir, "goods")
    bounds = goods.agg(F.coalesce(F.min("goods_id"), F.lit(0)).alias("lo"), F.coalesce(F.max("goods_id"), F.lit(0)).alias("hi")).first()
    return goods.filter(F.col("goods_id").between(bounds["lo"], bounds["hi"]))


SNAPSHOT_TARGET = "goods"


# Version offset of the first snapshot load; later loads count up from it and stay below all change offsets.
FIRST_LOAD = -(2**62)


def _version(offset: int, pos: int = 0) -> F.Column:
    return F.struct(F.lit(offset).cast("bigint").alias("offset"), F.lit(pos).alias("pos"))


def _load_snapshot(spark: SparkSession, data_dir: str, table: CellTable) -> int:
    """Write the snapshot as the table's next batch; returns the version offset of its cells."""
    cells, batch_id = rp.snapshot_cells(_snapshot_source(spark, data_dir), family=SNAPSHOT_FAMILY), table.writes.next_id(spark)
    offset = FIRST_LOAD + batch_id
    table.put(cells.select(F.lit(SNAPSHOT_TARGET).alias("target"), "*", _version(offset).alias("version")), batch_id)
    return offset


def snapshot_load(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Copy the goods table into the cell table, one cell per non-null column.

    The key bounds are read first; the copy reads the key range between
    them, and its cells replace earlier cells of the same address.
    """
    table = CellTable(cell_table or scratch_path(spark, "cells"))
    _load_snapshot(spark, data_dir, table)
    return table.current(spark).filter(F.col("target") == SNAPSHOT_TARGET).select("row_key", "family", "qualifier", "value")


def cell_delete_rows(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Delete from the snapshot cell table the rows of goods with null or negative stock."""
    table = CellTable(cell_table or scratch_path(spark, "cells"))
    offset = _load_snapshot(spark, data_dir, table)
    goods = read_table(spark, data_dir, "goods")
    keys = goods.filter(F.col("goods_stock").isNull() | (F.col("goods_stock") < 0)).select(
        F.lit(SNAPSHOT_TARGET).alias("target"), F.col("goods_id").cast("string").alias("row_key"),
        _version(offset, 1).alias("version"))
    table.delete_rows(keys, table.deletes.next_id(spark))
    return table.current(spark).filter(F.col("target") == SNAPSHOT_TARGET).select("row_key", "family", "qualifier", "value")


def snapshot_then_sync(spark: SparkSession, data_dir: str, database: str = "shop", table: str = "goods") -> DataFrame:
    """Seed the goods cells from a snapshot with the sync's key rules, then apply the sync.

    The seed uses the current flow of the source table (one configuration
    row, read once); seed writes carry the lowest write order, so any later
    change to the same cell wins.
    """
    flows = rp.latest_poll(read_table(spark, data_dir, "sync_flows"))
    flow = flows.filter((F.col("database_name") == database) & (F.col("table_name") == table)).orderBy(F.col("flow_id").desc()).first()
    if flow is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in CELL_COLUMNS))
    seed_rows = rp.goods_row_images(read_table(spark, data_dir, "goods")).select(
        "goods_id", "row_image",
        F.lit(flow["hbase_table"]).alias("hbase_table"), F.lit(flow["family"]).alias("family"),
        F.lit(flow["uppercase_qualifier"]).alias("uppercase_qualifier"), F.lit(flow["row_key"]).cast("string").alias("row_key"),
    )
    seed = rp.rows_to_cells(seed_rows, [F.lit(-1).cast("bigint").alias("offset"), F.lit(0).cast("int").alias("pos")])
    sync = rp.rows_to_cells(rp.insert_rows(routed_changes(spark, data_dir)), [F.col("msg_offset").alias("offset"), F.col("pos")])
    final = rp.current_cells(seed.unionByName(sync.filter(F.col("target") == flow["hbase_table"])))
    return final.select(*CELL_COLUMNS)


def cdc_merge_row_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current row image per source key after inserts, updates and deletes."""
    return rp.merge_row_images(_changes(spark, data_dir)).drop("version")


def source_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every source row that the change log tells of, with the time it was valid."""
    return rp.row_history(_changes(spark, data_dir))


def order_status_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long orders stay in each status and what comes next."""
    return rp.status_stays(_changes(spark, data_dir))


def replica_repair(spark: SparkSession, data_dir: str, cell_table: str | None = None) -> DataFrame:
    """Cells in which the insert-only replica differs from the sources' current rows, and how to mend them.

    With ``cell_table`` the held cells are those of that table; otherwise they
    are what the sync writes over the whole change topic.
    """
    flows = rp.current_flows(read_table(spark, data_dir, "sync_flows"))
    wanted = rp.wanted_cells(rp.merge_row_images(_changes(spark, data_dir)), jn.broadcast_if_small(flows))
    if cell_table:
        held = CellTable(cell_table).current(spark).withColumn("version", _version(0))
    else:
        held = rp.rows_to_cells(rp.insert_rows(routed_changes(spark, data_dir)), [F.col("msg_offset").alias("offset"), F.col("pos")])
    targets = flows.select(F.col("hbase_table").alias("target")).distinct()
    return rp.cell_repairs(wanted, held.join(jn.broadcast_if_small(targets), "target", "left_semi"))


def mend_replica(spark: SparkSession, repairs: DataFrame, cell_table: str, at_offset: int) -> None:
    """Apply ``replica_repair`` to a cell table, as writes of the change offset ``at_offset`` up to which it was made."""
    table = CellTable(cell_table)
    writes = repairs.select("target", "row_key", "family", "qualifier", "value", _version(at_offset, 2**31 - 1).alias("version"))
    table.put(writes, table.writes.next_id(spark))


# DuckDB SQL stating what the jobs above return, over views named like the tables.
FLOW_LATEST_SQL = """
SELECT flow_id, mode, database_name, table_name, hbase_table, family, uppercase_qualifier, commit_batch, row_key, status
FROM sync_flows WHERE polled_at = (SELECT max(polled_at) FROM sync_flows)
"""

RULE_LATEST_SQL = """
SELECT channel, rule_offset, published_at, register_date, history_purchase_times, max_purchase_path_length FROM (
  SELECT *, row_number() OVER (PARTITION BY channel ORDER BY rule_offset DESC) AS rn
  FROM channel_rules WHERE channel IS NOT NULL) WHERE rn = 1
"""

_SNAPSHOT_CELLS = """
SELECT CAST(goods_id AS VARCHAR) AS row_key, 'F' AS family, qualifier, value FROM (
  SELECT goods_id, 'goodsName' AS qualifier, goods_name AS value FROM goods
  UNION ALL SELECT goods_id, 'sellingPrice', CAST(selling_price AS VARCHAR) FROM goods
  UNION ALL SELECT goods_id, 'goodsStock', CAST(goods_stock AS VARCHAR) FROM goods
  UNION ALL SELECT goods_id, 'appraiseNum', CAST(appraise_num AS VARCHAR) FROM goods)
WHERE value IS NOT NULL
"""

SNAPSHOT_LOAD_SQL = _SNAPSHOT_CELLS

CELL_DELETE_ROWS_SQL = """
SELECT * FROM (""" + _SNAPSHOT_CELLS + """) c
WHERE c.row_key NOT IN (SELECT CAST(goods_id AS VARCHAR) FROM goods WHERE goods_stock IS NULL OR goods_stock < 0)
"""

CHANGE_CAPTURE_LAG_SQL = """
SELECT database, table_name, count(*) AS messages, avg(lag_ms) AS avg_lag_ms, max(lag_ms) AS max_lag_ms FROM (
  SELECT value->>'$.database' AS database, value->>'$.table' AS table_name,
         CAST(value->>'$.ts' AS BIGINT) - CAST(value->>'$.es' AS BIGINT) AS lag_ms
  FROM change_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.es') IN ('BIGINT', 'UBIGINT') AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT'))
GROUP BY database, table_name
"""

ORDER_STATUS_TIMES_SQL = """
WITH m AS (
  SELECT msg_offset, epoch_us(kafka_ts) AS arrived, upper(value->>'$.type') AS op, CAST(value->'$.data' AS JSON[]) AS data FROM change_messages
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.data') = 'ARRAY'
    AND value->>'$.database' = 'shop' AND value->>'$.table' = 'orders' AND upper(value->>'$.type') IN ('INSERT', 'UPDATE', 'DELETE')
), c AS (
  SELECT m.*, u.pos, m.data[u.pos]->>'$.id' AS id,
         CASE WHEN op <> 'DELETE' THEN coalesce(upper(m.data[u.pos]->>'$.status'), 'unknown') END AS status
  FROM m, unnest(range(1, len(m.data) + 1)) AS u(pos)
), b AS (
  SELECT *, lag(status) OVER (PARTITION BY id ORDER BY msg_offset, pos) AS earlier FROM c WHERE id IS NOT NULL
), s AS (
  SELECT *, lead(arrived) OVER w AS until, CASE WHEN lead(arrived) OVER w IS NULL THEN 'open' ELSE coalesce(lead(status) OVER w, 'deleted') END AS next_status
  FROM b WHERE status IS DISTINCT FROM earlier WINDOW w AS (PARTITION BY id ORDER BY msg_offset, pos))
SELECT status, next_status, count(*) AS stays, avg((until - arrived) / 3600000000) AS mean_hours, median((until - arrived) / 3600000000) AS median_hours
FROM s WHERE status IS NOT NULL GROUP BY status, next_status
"""
