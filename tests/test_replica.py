"""The live replica against plain Python, for any cut of the change topic."""

from __future__ import annotations

import datetime
import json
import random

import pytest

from riverbed.session import scratch_path
from riverbed.streaming.replica import LiveReplica
from riverbed.streaming.runner import run_to_end

START = datetime.datetime(2026, 3, 2)
MESSAGES = "msg_offset long, kafka_ts timestamp, value string"
FLOWS = ("polled_at timestamp, flow_id int, mode int, database_name string, table_name string, hbase_table string, family string, "
         "uppercase_qualifier boolean, commit_batch int, row_key string, status int")
#: The flow of shop.goods from a minute on: cell table, family, upper-case qualifiers, key columns and whether it runs.
POLLS = [(0, "GOODS", "F", True, "id", 2), (80, "GOODS", "G", False, "id", 2), (120, "GOODS", "G", False, "id", 1), (140, "OTHER", "F", False, "name,id", 2)]


def _messages() -> list[tuple]:
    """Made-up changes of a few rows over 200 minutes."""
    rng, out = random.Random(8), []
    for i in range(200):
        rows = [{"id": rng.choice(["1", "2", "3", None]), "name": rng.choice(["a", "b", None]), "Kind": str(i)} for _ in range(rng.randrange(1, 3))]
        value = {"database": "shop", "table": rng.choice(["goods", "goods", "else"]), "type": rng.choice(["INSERT", "update", "DELETE", "ALTER"]), "data": rows}
        out.append((i, START + datetime.timedelta(minutes=i), json.dumps(value) if i % 30 else "{"))
    return out


def _expected() -> set[tuple]:
    owned = {}
    for offset, at, text in _messages():
        value = json.loads(text) if text != "{" else {"table": None}
        target, family, upper, keys, status = next(p[1:] for p in reversed(POLLS) if START + datetime.timedelta(minutes=p[0]) <= at)
        if value["table"] != "goods" or status != 2 or value["type"].upper() == "ALTER":
            continue
        for pos, row in enumerate(value["data"]):
            if row["id"]:
                key = "|".join(row[k] or "" for k in keys.split(","))
                cells = {} if value["type"] == "DELETE" else {(target, key, family, c.upper() if upper else c): v for c, v in row.items() if v is not None}
                owned[target, row["id"]] = ((offset, pos), cells)
    return {(*address, value) for address, value in {a: v for _, cells in sorted(owned.values(), key=lambda o: o[0]) for a, v in cells.items()}.items()}


@pytest.mark.parametrize("cuts", [[200], [10, 90, 91, 150, 200]], ids=["one micro-batch", "five micro-batches and restarts"])
def test_cells_follow_their_sources(spark, cuts):
    root, before = scratch_path(spark, "replica_test"), 0
    flows = [(START + datetime.timedelta(minutes=m), 1, 0, "shop", "goods", t, f, u, 1, k, s) for m, t, f, u, k, s in POLLS]
    for cut in cuts:
        spark.createDataFrame(_messages()[before:cut], MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/changes")
        before = cut
        replica = LiveReplica(spark, f"{root}/run", lambda: spark.createDataFrame(flows, FLOWS), merge_every=2)
        run_to_end(replica.start(spark.readStream.schema(MESSAGES).parquet(f"{root}/changes"), available_now=True))
    found = replica.cells().collect()
    assert {(r.target, r.row_key.split("_", 1)[1], r.family, r.qualifier, r.value) for r in found} == _expected() and len(found) == len(_expected())
    assert {c[0] for c in _expected()} == {"GOODS", "OTHER"} and replica.quarantine.read(spark).count() == 7


def test_the_configuration_is_read_again_by_the_clock(spark):
    readings = []

    def read_flows():
        readings.append(1)
        return spark.createDataFrame([], FLOWS)

    for seconds, expected in ((0.0, 3), (3600.0, 1)):
        readings.clear()
        replica = LiveReplica(spark, scratch_path(spark, "replica_test"), read_flows, refresh_seconds=seconds)
        for _ in range(3):
            replica.routes()
        assert len(readings) == expected
