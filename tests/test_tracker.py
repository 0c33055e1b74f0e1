"""The live tracker against plain Python, for any cut of the topics into micro-batches."""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.operators import ordered
from riverbed.session import scratch_path
from riverbed.streaming.runner import run_to_end
from riverbed.streaming.tracker import PurchaseTracker
from tests.conftest import bag

HOUR = 3_600_000
START = datetime.datetime(2026, 3, 2)
SCHEMA = "msg_offset long, kafka_ts timestamp, value string"


def _messages():
    """Made-up events of a few users over five days, some of them late, and rules that change on the way."""
    rng = random.Random(4)
    events, rules = [], []
    for i in range(400):
        time = i * HOUR * 5 * 24 // 400 - rng.choice([0, 0, 0, rng.randrange(30 * HOUR)])
        kind = rng.choice(["VIEW_PRODUCT", " view_product", "ADD_TO_CART", "PURCHASE", "REMOVE_FROM_CART", "OTHER"])
        value = {"userId": rng.choice(["u1", "u1", "u2", "u|3"]), "channel": rng.choice(["APP", "WEB"]), "eventType": kind, "eventTime": str(time)}
        text = rng.choice(["[1]", None, '{"userId": 5}']) if i % 50 == 7 else json.dumps(value)
        events.append((i * 10, START + datetime.timedelta(hours=i * 0.3), text))
    for i, (hour, channel, most) in enumerate([(-1, "APP", 2), (30, "APP", None), (40, "WEB", 1), (60, "APP", 4), (61, "APP", 3)]):
        rules.append((i, START + datetime.timedelta(hours=hour), json.dumps({"channel": channel, "maxPurchasePathLength": most})))
    return events, [*rules, (9, START, "not json")]


def _expected(events, rules):
    newest, kept, alerts = None, {}, []
    for offset, at, text in events:
        value = json.loads(text or "[]")
        if not isinstance(value, dict) or not isinstance(value["userId"], str):
            continue
        time = int(value["eventTime"])
        late, newest = newest is not None and time < newest - 24 * HOUR, max(time, newest or time)
        kind = value["eventType"].strip().upper()
        if not late and kind != "OTHER":
            kept.setdefault((value["userId"], value["channel"]), []).append((time, offset, kind, at))
    for (user, channel), own in kept.items():
        number, path = 1, []
        for _, _, kind, at in sorted(own):
            path.append(kind)
            if kind == "PURCHASE":
                known = [json.loads(r) for _, t, r in rules if r[0] == "{" and t <= at]
                most = [r["maxPurchasePathLength"] for r in known if r["channel"] == channel and r["maxPurchasePathLength"] is not None]
                if most and len(path) > most[-1]:
                    alerts.append((user, channel, number, len(path), dict(Counter(path))))
                number, path = number + 1, []
    return alerts


@pytest.mark.parametrize("cuts", [[400], [37, 38, 120, 300, 400]], ids=["one micro-batch", "five micro-batches and restarts"])
def test_alerts_do_not_depend_on_micro_batches(spark, cuts, monkeypatch):
    monkeypatch.setattr(ordered, "TARGET_BUCKET_ROWS", 20)
    events, rules = _messages()
    root, sent = scratch_path(spark, "tracker_test"), []
    spark.createDataFrame(rules, SCHEMA).coalesce(1).write.parquet(f"{root}/rules")
    before, early = 0, []
    for cut in cuts:
        spark.createDataFrame(events[before:cut], SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/events")
        before = cut
        tracker = PurchaseTracker(spark, f"{root}/run", publish=lambda df, i: sent.extend(df.select("key", "value").collect()))
        topics = [spark.readStream.schema(SCHEMA).parquet(f"{root}/{t}") for t in ("events", "rules")]
        run_to_end(tracker.start(*topics, available_now=True))
        early.append(len(sent))
    tracker.finish()
    tracker.finish()
    want = _expected(events, rules)
    assert bag(tracker.alerts().collect()) == bag(want)
    assert sorted(r.key for r in sent) == sorted(json.dumps({"userId": u, "channel": c, "path_no": n}, separators=(",", ":")) for u, c, n, _, _ in want)
    assert 0 < early[-1] < len(want) and early == sorted(early)
    assert tracker.quarantine.read(spark).where(F.col("source") == "events").count() == 8


def test_topics_without_messages(spark):
    root = scratch_path(spark, "tracker_test")
    for topic in ("events", "rules"):
        spark.createDataFrame([], SCHEMA).write.parquet(f"{root}/{topic}")
    tracker = PurchaseTracker(spark, f"{root}/run")
    run_to_end(tracker.start(*[spark.readStream.schema(SCHEMA).parquet(f"{root}/{t}") for t in ("events", "rules")], available_now=True))
    tracker.finish()
    assert tracker.alerts().count() == 0
