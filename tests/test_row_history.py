"""Row versions and replica repairs from a made-up change log, against plain Python."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from riverbed.operators import ordered
from riverbed.operators import replication as rp
from riverbed.plans.replication import cdc_merge_row_images, mend_replica, replica_repair, source_row_history
from riverbed.session import scratch_path
from riverbed.sources.cells import CellTable
from tests.conftest import bag

START = datetime.datetime(2026, 3, 2)
FLOWS = ("polled_at timestamp, flow_id int, mode int, database_name string, table_name string, hbase_table string, family string, "
         "uppercase_qualifier boolean, commit_batch int, row_key string, status int")


def _log(size: int = 300) -> list[tuple]:
    """Made-up changes of a few rows, most of them of one, with repeated images and times that run backwards."""
    rng, out = random.Random(3), []
    for i in range(size):
        rows = [{"id": rng.choice(["1", "1", "1", "2", None, "3"]), "name": rng.choice(["a", "b", None]), "Type": "x"} for _ in range(rng.randrange(3))]
        value = {"database": rng.choice(["shop", "shop", None]), "table": "goods", "type": rng.choice(["INSERT", "update", "UPDATE", "DELETE", "ALTER"]), "data": rows or None}
        out.append((i * 7, START + datetime.timedelta(minutes=rng.randrange(size)), json.dumps(value) if i % 40 else "[]"))
    last = {"database": "shop", "table": "goods", "type": "INSERT", "data": [{"id": "9", "name": "kept", "Type": None}]}
    return [*out, (size * 7 - 1, START, json.dumps(last))]


def _versions(log: list[tuple]) -> list[tuple]:
    found, held, numbers = [], {}, {}
    for _, at, text in log:
        value = json.loads(text)
        kind = value["type"].upper() if value else ""
        for row in value["data"] or [] if kind in ("INSERT", "UPDATE", "DELETE") else []:
            key = (value["database"], value["table"], row["id"])
            if row["id"] is None or (kind != "DELETE" and key in held and held[key][1] == row):
                continue
            if key in held:
                found.append((*key, *held.pop(key), at))
            if kind != "DELETE":
                numbers[key] = numbers.get(key, 0) + 1
                held[key] = (numbers[key], row, at)
    return found + [(*key, *version, None) for key, version in held.items()]


@pytest.fixture
def data_dir(spark):
    root = scratch_path(spark, "row_history_test")
    spark.createDataFrame(_log(), "msg_offset long, kafka_ts timestamp, value string").write.parquet(f"{root}/change_messages.parquet")
    flow = (1, 0, "shop", "goods", "GOODS", "F", True, 1, "id", 2)
    polls = [(START, *flow), (START + datetime.timedelta(minutes=100), *flow[:5], "G", False, *flow[7:]), (START + datetime.timedelta(minutes=100), 0, *flow[1:])]
    spark.createDataFrame(polls, FLOWS).write.parquet(f"{root}/sync_flows.parquet")
    return root


@pytest.mark.parametrize("bucket_rows", [1_000_000, 10])
def test_versions_of_every_row(spark, data_dir, monkeypatch, bucket_rows):
    monkeypatch.setattr(ordered, "TARGET_BUCKET_ROWS", bucket_rows)
    found = source_row_history(spark, data_dir).collect()
    assert bag(found) == bag(_versions(_log()))
    assert bag(cdc_merge_row_images(spark, data_dir).collect()) == bag((*v[:3], v[4]) for v in found if v[6] is None)


def test_repairs_turn_held_cells_into_wanted_ones(spark, data_dir):
    repairs = replica_repair(spark, data_dir)
    assert {r.action for r in repairs.collect()} == {"put", "delete"}
    messages, flows = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("change_messages", "sync_flows"))
    table = f"{data_dir}/cells"
    CellTable(table).put(rp.sync_cells(messages, flows), 0)
    assert sorted(map(str, replica_repair(spark, data_dir, table).collect())) == sorted(map(str, repairs.collect()))
    mend_replica(spark, repairs, table, 300 * 7)
    current = [v[4] for v in _versions(_log()) if v[0] == "shop" and v[6] is None]
    expected = {(row["id"], "G", column, value) for row in current for column, value in row.items() if value is not None}
    held = CellTable(table).current(spark).where("target = 'GOODS'").collect()
    assert {(r.row_key.split("_")[1], r.family, r.qualifier, r.value) for r in held} == expected and len(held) == len(expected)
    assert replica_repair(spark, data_dir, table).count() == 0


def test_a_flow_without_key_columns_fails(spark, data_dir):
    flows = spark.read.parquet(f"{data_dir}/sync_flows.parquet").replace("id", None, "row_key")
    rows = rp.merge_row_images(rp.decode_changes(spark.read.parquet(f"{data_dir}/change_messages.parquet")))
    with pytest.raises(Exception, match="row key"):
        rp.wanted_cells(rows, rp.current_flows(flows)).collect()
