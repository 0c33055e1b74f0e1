"""Visits, baskets, returning buyers and segments on small made-up clickstreams."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.operators import customers as cu

EVENTS = "user_id string, event_time long, channel string, event_type string, product struct<product_id:int,price:double,amount:int>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    return [(rng.choice(["hot", "hot", "a", " a", None, "b"]), rng.choice([None, rng.randrange(3 * 7 * cu.DAY_MS)]) if i % 20 == 0 else rng.randrange(3 * 7 * cu.DAY_MS),
             rng.choice(["APP", "app", None]), rng.choice(["PURCHASE", " purchase ", "VIEW_PRODUCT", None]),
             rng.choice([None, (rng.randrange(9), 2.5, rng.choice([None, 3]))])) for i in range(900)]


def test_visits_are_cut_at_exactly_the_gap(spark):
    gap = cu.VISIT_GAP_MS
    times = [5, gap + 5, gap + 6, 2 * gap + 4, 10 * gap, 9 * gap + 1, -1, -gap]
    events = spark.createDataFrame([("u", t, "APP", "VIEW_PRODUCT", None) for t in times], EVENTS)
    found = [(r.visit_start, r.visit_end, r.events) for r in cu.visits(events).orderBy("visit_start").collect()]
    assert found == [(-gap, 5, 3), (gap + 5, 2 * gap + 4, 3), (9 * gap + 1, 10 * gap, 2)]


def test_visits_match_plain_python(spark, rows):
    expected = {}
    for user in {r[0] for r in rows} - {None}:
        visit = []
        for event in [*sorted((r for r in rows if r[0] == user and r[1] is not None), key=lambda r: r[1]), (user, math.inf)]:
            if visit and event[1] - visit[-1][1] >= cu.VISIT_GAP_MS:
                expected[user, visit[0][1]] = (visit[-1][1], len(visit), len({e[2] for e in visit} - {None}),
                                               sum((e[3] or "").strip().upper() == "PURCHASE" for e in visit))
                visit = []
            visit.append(event)
    found = cu.visits(spark.createDataFrame(rows, EVENTS).repartition(7)).collect()
    assert {(r.user_id, r.visit_start): (r.visit_end, r.events, r.channels, r.purchases) for r in found} == expected


@pytest.mark.parametrize("part", [500, 2, 1])
def test_pairs_of_products_for_any_size_of_parts(spark, rows, part):
    bought = {}
    for user, _, _, _, product in rows:
        if user and product:
            bought.setdefault(user, set()).add(product[0])
    users, single = len(bought), {p: sum(p in b for b in bought.values()) for p in range(9)}
    expected = {}
    for a, b in itertools.combinations(range(9), 2):
        if both := sum({a, b} <= own for own in bought.values()):
            expected[a, b] = (both, pytest.approx(both * users / (single[a] * single[b])))
    found = cu.bought_together(spark.createDataFrame(rows, EVENTS).select("user_id", "product.product_id"), part=part).collect()
    assert {(r.product_a, r.product_b): (r.buyers, r.lift) for r in found} == expected and len(found) == len(expected)


def test_segments_are_close_groups_and_repeatable(spark):
    rng = np.random.default_rng(1)
    centres = np.array([[0, 0], [50, 1], [0, 9], [60, 12]])
    points = np.concatenate([c + rng.standard_normal((40, 2)) for c in centres])
    users = spark.createDataFrame([(f"u{i}", float(x), float(y)) for i, (x, y) in enumerate(points)], "user_id string, x double, y double")
    features = {"x": F.col("x"), "y": F.col("y"), "flat": F.lit(3.0)}
    found = {r.user_id: r.segment for r in cu.segments(users, features).collect()}
    groups = [{found[f"u{i}"] for i in range(40 * g, 40 * g + 40)} for g in range(4)]
    assert all(len(g) == 1 for g in groups) and set.union(*groups) == {0, 1, 2, 3}
    assert {r.user_id: r.segment for r in cu.segments(users, features).collect()} == found
    assert [r.segment for r in cu.segments(users.limit(1), features).collect()] == [0]
    assert cu.segments(users.limit(0), features).count() == 0


def test_no_events(spark):
    events = spark.createDataFrame([], EVENTS)
    assert cu.visits(events).count() == cu.weekly_retention(events).count() == cu.user_values(events).count() == 0
    assert cu.bought_together(events.select("user_id", "product.product_id")).count() == 0
