"""The hourly forecast against plain Python, and its error on a known rhythm."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from riverbed.operators.forecast import HALF_LIFE_WEEKS, HOUR_MS, OWN_RHYTHM, hourly_forecast
from riverbed.plans.clickstream import purchase_forecast

ROWS = "channel string, event_time long, received_at timestamp, content string"
UTC = dt.timezone.utc


def at(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, UTC)


def expected(rows, cutoff):
    first = cutoff // HOUR_MS
    rows = [r for r in rows if r[0] is not None and r[1] is not None]
    known = [r for r in rows if r[2] is not None and r[2] < at(cutoff)]
    start = max(first - 8 * 168, min(int(r[2].timestamp()) // 3600 for r in known))
    weight = {h: 0.5 ** ((first - h) / (HALF_LIFE_WEEKS * 168)) for h in range(start, first)}
    day = {h: ((h - first) % 168 + first % 24) // 24 % 7 for h in range(start, first + 168)}
    held = [(c, t // HOUR_MS) for c, t, *_ in known if t // HOUR_MS in weight]
    total, came, out = sum(weight[h] for _, h in held), Counter((c, t // HOUR_MS) for c, t, *_ in rows), {}
    rate = [sum(weight[h] for _, h in held if h % 24 == k) / sum(w for h, w in weight.items() if h % 24 == k) for k in range(24)]
    for channel in {r[0] for r in known}:
        own = [h for c, h in held if c == channel]
        base = [r * sum(weight[h] for h in own) / total for r in rate]
        hourly = [(sum(weight[h] for h in own if h % 24 == k) + OWN_RHYTHM)
                  / (base[k] * sum(w for h, w in weight.items() if h % 24 == k) + OWN_RHYTHM) * base[k] for k in range(24)]
        daily = [(sum(weight[h] for h in own if day[h] == d) + OWN_RHYTHM)
                 / (sum(w * hourly[h % 24] for h, w in weight.items() if day[h] == d) + OWN_RHYTHM) for d in range(7)]
        out |= {(channel, h): (hourly[h % 24] * daily[day[h]], came[channel, h]) for h in range(first, first + 168)}
    return out


@pytest.mark.parametrize("hour", [0, 17])
def test_forecast_matches_plain_python(spark, hour):
    rng, cutoff = random.Random(hour), int(dt.datetime(2026, 5, 4, hour, tzinfo=UTC).timestamp() * 1000)
    rows = []
    for _ in range(3000):
        time = cutoff + rng.randrange(-20 * 24, 8 * 24) * HOUR_MS + rng.randrange(HOUR_MS)
        rows.append((rng.choice(["hot", "hot", "hot", "a", None]), rng.choice([time] * 30 + [None]), at(time + rng.choice([0, 0, 90_000_000])), "x"))
    rows += [("new", cutoff + 5, at(cutoff + 5), "x"), ("old", cutoff - 10**11, at(cutoff - HOUR_MS), "x"), ("lost", cutoff - 5, None, "x"), rows[0]]
    wanted = expected(rows, cutoff)
    found = {(r.channel, int(r.hour_start.astimezone(UTC).timestamp()) // 3600): (r.forecast, r.actual)
             for r in hourly_forecast(spark.createDataFrame(rows, ROWS), cutoff).collect()}
    assert found.keys() == wanted.keys() and {c for c, _ in found} == {"hot", "a", "old"}
    assert all(found[k][1] == wanted[k][1] and found[k][0] == pytest.approx(wanted[k][0], abs=1e-9) for k in wanted)


def test_no_rows_or_none_known(spark):
    rows = spark.createDataFrame([("a", 10**12, at(10**12), "x")], ROWS)
    assert hourly_forecast(rows, 10**12 - 10**9).count() == hourly_forecast(rows.limit(0), 10**12).count() == 0


def test_forecast_beats_the_week_before(spark, sf001):
    rows = purchase_forecast(spark, sf001).collect()
    before = {(r.channel, r.hour_start): r.actual for r in purchase_forecast(spark, sf001, "2026-03-16T00:00:00+00:00").collect()}
    week = dt.timedelta(weeks=1)
    assert len(rows) % 168 == 0 and all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    assert sum(r.actual for r in rows) > 1000 and error <= 0.7 * sum((before.get((r.channel, r.hour_start - week), 0) - r.actual) ** 2 for r in rows)
