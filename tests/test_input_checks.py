"""Inputs at the edge of what the readers accept."""

from __future__ import annotations

import pytest

from riverbed.streaming.tracker import mark_events
from riverbed.plans.sequences import sequence_scan
from riverbed.sources.topics import split_valid


def test_only_whole_json_objects_are_messages(spark):
    good = ['{"a":1}', ' {"a":{"b":[1,2]}}\n', "{}"]
    bad = ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1},5]', '{"a":1', "[1]", "7", "", None]
    valid, rest = split_valid(spark.createDataFrame([(v,) for v in good + bad], "value string"))
    assert sorted(r.value for r in valid.collect()) == sorted(good)
    assert sorted(str(r.value) for r in rest.collect()) == sorted(map(str, bad))


@pytest.mark.parametrize(("lo", "hi"), [(2**63 - 3, 2**63 - 1), (-(2**63), -(2**63) + 2), (5, 5), (5, 4)])
def test_sequences_reach_both_ends_of_the_range(spark, lo, hi):
    assert sorted(r.n for r in sequence_scan(spark, "unused", lo, hi).collect()) == list(range(lo, hi + 1))


def test_tracker_takes_only_text_as_user_id(spark):
    event = '{"userId": %s, "channel": "APP", "eventType": "PURCHASE", "eventTime": 5}'
    messages = spark.createDataFrame([(event % user,) for user in ('"7"', "7", "null", "true", '"u"')], "value string")
    assert [r.valid for r in mark_events(messages).collect()] == [True, False, False, False, True]
