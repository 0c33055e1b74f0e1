"""Small hand-built inputs with known results, odd rows included."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from riverbed.functions.rowkeys import row_key_or_fail
from riverbed.operators import journeys as jr
from riverbed.operators import ordered as od
from riverbed.operators import replication as rp
from riverbed.operators.text import running_word_totals, word_counts, words
from tests.conftest import bag


SCORES = [(0, "class1", "a", 100), (1, "class1", "b", 78), (2, "class1", "c", 99),
          (3, "class2", "d", 81), (4, "class2", "e", 59), (5, "class2", "f", 97)]


def test_count_window_reduce_keeps_first_student(spark):
    df = spark.createDataFrame(SCORES, "seq long, class_name string, student string, score long")
    got = bag(od.count_windows(df, "class_name", "seq", "score", 2, ["student"]).collect())
    assert got == [("class1", 1, 178, "a"), ("class2", 1, 140, "d")]


def test_count_window_null_student_and_negative_scores(spark):
    rows = [(0, "k", None, 1), (1, "k", "x", 2), (2, "k", "y", -3), (3, "k", "z", -4), (4, "k", "w", 7)]
    df = spark.createDataFrame(rows, "seq long, class_name string, student string, score long")
    w = od.count_windows(df, "class_name", "seq", "score", 2, ["student"])
    got = bag(w.select("window_no", "student", (F.col("value_sum") / 2).alias("avg"),
                       F.expr("value_sum div 2").cast("double").alias("trunc")).collect())
    assert got == [(1, None, 1.5, 1.0), (2, "y", -3.5, -3.0)]


def test_keyed_avg_every_three(spark):
    rows = [(i, k, v) for i, (k, v) in enumerate([(1, 4), (2, 3), (3, 1), (1, 2), (3, 2), (1, 2), (2, 2), (2, 9)])]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    w = od.count_windows(df, "key", "seq", "value", 3)
    assert bag(w.select("key", F.expr("value_sum div 3")).collect()) == [(1, 2), (2, 4)]


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 5, 1, 3, 4, 5, 6, 7, 1, 4, 5, 3, 9, 9, 2, 1],
     [(5, 4, "2 3 4 5 "), (11, 5, "3 4 5 6 7 "), (18, 6, "4 5 3 9 9 2 ")]),
    ([7, 1, 1, 8, 9, 1, 5], [(1, 1, "7 "), (5, 2, "8 9 ")]),
])
def test_delimiter_segments(spark, values, expected):
    df = spark.createDataFrame(list(enumerate(values)), "seq long, value long")
    got = bag(od.delimiter_segments(df, [], "seq", "value", 1, width=4).select("closing_seq", "size", "text").collect())
    assert got == expected


def test_prefix_matches_plain_cumulative_sum_across_buckets(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, rnd.choice([1, 1, 1, 2, 3]), rnd.randint(-5, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    got = od.running_totals(df, "key", "seq", "value", width=16).toPandas().sort_values("seq")
    pdf = pd.DataFrame(rows, columns=["seq", "key", "value"])
    pdf["want"] = pdf.groupby("key")["value"].cumsum()
    assert list(got["total"]) == list(pdf["want"])


def test_list_positions_newest_first(spark):
    df = spark.createDataFrame([("k", 5, "a"), ("k", 9, "b"), ("k", 7, "a"), ("j", 1, "z")], "list_key string, o long, value string")
    got = bag(od.list_positions(df, ["list_key"], "o", width=2).select("list_key", "position", "value").collect())
    assert got == [("j", 0, "z"), ("k", 0, "b"), ("k", 1, "a"), ("k", 2, "a")]


def test_trailing_watermark_ignores_null_times(spark):
    df = spark.createDataFrame([(0, 100), (1, None), (2, 50), (3, 200), (4, 120)], "o long, t long")
    got = bag(od.trailing_watermark(df, "o", "t", 60, width=2).select("o", "watermark_ms").collect())
    assert got == [(0, None), (2, 40), (3, 40), (4, 140)]


EVENTS = "event_offset long, user_id string, channel string, event_type string, event_time long, received_at timestamp"


def _events(spark, types, user="u1", channel="APP"):
    import datetime
    base = datetime.datetime(2026, 3, 2)
    rows = [(i, user, channel, t, 1000 + i, base + datetime.timedelta(seconds=i)) for i, t in enumerate(types)]
    return spark.createDataFrame(rows, EVENTS)


def test_purchase_paths_and_alerts(spark):
    ev = _events(spark, ["VIEW_PRODUCT", "ADD_TO_CART", " view_product ", "PURCHASE", "Purchase", "VIEW_PRODUCT", "SHARE"])
    paths = jr.closed_paths(ev, closing_cols=["received_at"])
    got = bag(paths.select("path_no", "purchase_path_length", "event_type_counts", "closed_offset").collect())
    assert got == [(1, 4, (("ADD_TO_CART", 1), ("PURCHASE", 1), ("VIEW_PRODUCT", 2)), 3), (2, 1, (("PURCHASE", 1),), 4)]
    import datetime
    rules = spark.createDataFrame(
        [(1, datetime.datetime(2026, 3, 1), "APP", 3), (2, datetime.datetime(2026, 3, 1), "APP", None),
         (3, datetime.datetime(2026, 3, 3), "APP", 0), (4, datetime.datetime(2026, 3, 1), None, 1)],
        "rule_offset long, published_at timestamp, channel string, max_purchase_path_length int")
    alerts = jr.path_alerts(paths, jr.rule_intervals(rules), "channel", "received_at")
    assert bag(alerts.select("path_no", "max_length", "rule_offset").collect()) == [(1, 3, 1)]


def test_open_path_after_last_purchase(spark):
    ev = _events(spark, ["ADD_TO_CART", "PURCHASE", "ADD_TO_CART", "REMOVE_FROM_CART", "VIEW_PRODUCT"])
    got = bag(jr.open_paths(ev).select("open_length", "adds", "removes", "last_event_time").collect())
    assert got == [(3, 1, 1, 1004)]


def test_salted_row_key_keeps_separator_for_missing_column(spark):
    df = spark.createDataFrame([({"id": "1", "user": "10001"}, "id,user"), ({"id": "2"}, " id,user "),
                                ({"id": "3"}, "id, user")], "row_image map<string,string>, spec string")
    got = [r[0] for r in df.select(row_key_or_fail(F.col("row_image"), F.col("spec"))).collect()]
    assert got[0] == "467e97f5_1|10001"
    assert got[1].endswith("_2|") and got[2].endswith("_3|")


def test_salted_row_key_null_spec_fails(spark):
    df = spark.createDataFrame([({"id": "1"}, None)], "row_image map<string,string>, spec string")
    with pytest.raises(Exception):
        df.select(row_key_or_fail(F.col("row_image"), F.col("spec"))).collect()


def test_snapshot_cells_skip_nulls(spark):
    goods = spark.createDataFrame([(1, None, "6319.00", 10, 5)], "goods_id long, goods_name string, selling_price string, goods_stock int, appraise_num int")
    goods = goods.withColumn("selling_price", F.col("selling_price").cast("decimal(12,2)"))
    got = bag(rp.snapshot_cells(goods).collect())
    assert got == [("1", "F", "appraiseNum", "5"), ("1", "F", "goodsStock", "10"), ("1", "F", "sellingPrice", "6319.00")]


def _msg(offset, ts, table, type_, data):
    import json
    import datetime
    value = json.dumps({"data": data, "database": "shop", "table": table, "type": type_, "isDdl": False, "es": 1, "ts": 2})
    return (offset, 0, datetime.datetime(2026, 3, 2, 1) + datetime.timedelta(minutes=offset), value)


def test_incremental_sync_applies_inserts_only(spark):
    import datetime
    msgs = [
        _msg(0, None, "orders", "INSERT", [{"id": "1", "user": "10001", "amt": "5", "note": "a"}, {"id": "2", "user": None, "amt": "7"}]),
        _msg(1, None, "orders", "insert", [{"id": "1", "user": "10001", "amt": "6", "note": None}]),
        _msg(2, None, "orders", "UPDATE", [{"id": "1", "user": "10001", "amt": "9"}]),
        _msg(3, None, "orders", "DELETE", [{"id": "2"}]),
        _msg(4, None, "goods", "INSERT", [{"id": "3"}]),
        _msg(5, None, "other", "INSERT", [{"id": "4"}]),
        _msg(6, None, "orders", "INSERT", []),
        (7, 0, datetime.datetime(2026, 3, 2, 2), "{not json"),
    ]
    changes = spark.createDataFrame(msgs, "msg_offset long, topic_partition int, kafka_ts timestamp, value string")
    polled = datetime.datetime(2026, 3, 2)
    flows = spark.createDataFrame([
        (1, polled, 1, 0, "shop", "orders", "SHOP.ORDERS", "F", True, 10, "id,user", 2),
        (2, polled, 2, 0, "shop", "goods", "SHOP.GOODS", "F", True, 10, "id", 1),
    ], "flow_rev long, polled_at timestamp, flow_id int, mode int, database_name string, table_name string, "
       "hbase_table string, family string, uppercase_qualifier boolean, commit_batch int, row_key string, status int")
    cells = rp.current_cells(rp.sync_cells(changes, flows))
    got = bag(cells.select("row_key", "qualifier", "value").collect())
    assert got == [("43b864bd_2|", "AMT", "7"), ("43b864bd_2|", "ID", "2"),
                   ("467e97f5_1|10001", "AMT", "6"), ("467e97f5_1|10001", "ID", "1"),
                   ("467e97f5_1|10001", "NOTE", "a"), ("467e97f5_1|10001", "USER", "10001")]


def test_merge_row_images_applies_updates_and_deletes(spark):
    from riverbed.sources.topics import decode_changes
    msgs = [
        _msg(0, None, "orders", "INSERT", [{"id": "1", "amt": "5"}, {"id": "2", "amt": "7"}]),
        _msg(1, None, "orders", "update", [{"id": "1", "amt": "9", "note": None}]),
        _msg(2, None, "orders", "DELETE", [{"id": "2"}]),
        _msg(3, None, "orders", "ALTER", [{"id": "1"}]),
    ]
    changes = decode_changes(spark.createDataFrame(msgs, "msg_offset long, topic_partition int, kafka_ts timestamp, value string"))
    got = bag(rp.merge_row_images(changes).select("id", "row_image").collect())
    assert got == [("1", (("amt", "9"), ("id", "1"), ("note", None)))]


def test_fill_joins_mark_missing_sides(spark):
    from riverbed.operators import joins as jn
    left = spark.createDataFrame([("o1", 1), ("o2", 2), ("o3", None)], "order_no string, good_id long")
    right = spark.createDataFrame([(1, "a"), (3, None)], "goods_id long, goods_name string")
    j = jn.fill_join(left, right, F.col("good_id") == F.col("goods_id"), "full")
    got = bag(j.select(F.when(F.col("_l"), F.col("good_id")).otherwise(F.col("goods_id")),
                       jn.text_or_fill(F.col("_l"), F.col("order_no")),
                       jn.text_or_fill(F.col("_r"), F.col("goods_name"))).collect())
    assert got == [(1, "o1", "a"), (2, "o2", "null"), (3, "null", None), (None, "o3", "null")]


def test_cell_table_last_write_wins_and_deletes_are_versioned(spark):
    import uuid

    from riverbed.session import checkpoint_root
    from riverbed.sources.cells import CellTable

    table = CellTable(f"{checkpoint_root(spark)}/tests/cells/{uuid.uuid4().hex}")
    schema = "target string, row_key string, family string, qualifier string, value string, version struct<offset:bigint,pos:int>"
    table.put(spark.createDataFrame([("t", "r1", "F", "A", "1", (1, 0)), ("t", "r1", "F", "B", "x", (1, 0)),
                                     ("t", "r2", "F", "A", "2", (1, 1))], schema), 0)
    table.put(spark.createDataFrame([("t", "r1", "F", "A", "3", (2, 0)), ("t", "r2", "F", "A", "old", (0, 0))], schema), 1)
    table.delete_rows(spark.createDataFrame([("t", "r2", (3, 0)), ("t", "absent", (3, 0))],
                                            "target string, row_key string, version struct<offset:bigint,pos:int>"), 0)
    table.put(spark.createDataFrame([("t", "r2", "F", "C", "new", (4, 0))], schema), 2)
    got = bag(table.current(spark).select("row_key", "qualifier", "value").collect())
    assert got == [("r1", "A", "3"), ("r1", "B", "x"), ("r2", "C", "new")]


def _topic(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "msg_offset long, value string")


def test_decode_events_reads_time_as_integer_or_integer_text(spark):
    from riverbed.sources.topics import decode_events
    # made-up messages for the test, including broken ones
    msgs = _topic(spark, [
        '{"userId":"10","channel":"APP","eventType":"PURCHASE","eventTime":"1772409863929","data":{"productId":101,"price":246.0,"amount":2}}',
        '{"userId":"11","channel":null,"eventType":"VIEW_PRODUCT","eventTime":1772409863930,"data":{"productId":102}}',
        '{"userId":"12","eventType":"x","eventTime":"soon","ua":"' + "a" * 5000 + '"}',
        '{"userId":"13","eventTime":1.5}', '[1,2]', '', None, '{"userId":"14","eventTime":"12', 'null',
    ])
    got = bag(decode_events(msgs).select("msg_offset", "userId", "channel", "eventTime", "productId", "price", "amount").collect())
    assert got == [(0, "10", "APP", 1772409863929, 101, 246.0, 2), (1, "11", None, 1772409863930, 102, None, None),
                   (2, "12", None, None, None, None, None), (3, "13", None, None, None, None, None)]


def test_decode_orders_rounds_money_half_up_and_nulls_wrong_kinds(spark):
    from riverbed.sources.topics import decode_orders
    msgs = _topic(spark, [
        '{"orderNo":"a","userId":10001,"goodId":3,"goodsMoney":"123.455","realTotalMoney":1.005,"payFrom":3,"province":"4"}',
        '{"orderNo":"b","userId":"10002","goodsMoney":12,"province":35}',
    ])
    got = bag(decode_orders(msgs).select("order_no", "user_id", "good_id", "goods_money", "real_total_money", "pay_from",
                                         "province_code").collect())
    import decimal
    assert got == [("a", 10001, 3, decimal.Decimal("123.46"), decimal.Decimal("1.01"), 3, None),
                   ("b", None, None, decimal.Decimal("12.00"), None, None, 35)]


def test_decode_rules_and_encode_results(spark):
    from riverbed.sources.topics import decode_rules, encode_json
    rules = decode_rules(_topic(spark, ['{"channel":"APP","registerDate":"2018-01-01","historyPurchaseTimes":0,'
                                         '"maxPurchasePathLength":3}', 'oops']))
    assert [tuple(r) for r in rules.select("channel", "register_date", "history_purchase_times",
                                           "max_purchase_path_length").collect()] == [("APP", "2018-01-01", 0, 3)]
    results = spark.createDataFrame([("u1", "APP", 4, {"PURCHASE": 1, "VIEW_PRODUCT": 3})],
                                    "userId string, channel string, purchasePathLength int, eventTypeCounts map<string,int>")
    value = encode_json(results, ["userId", "channel", "purchasePathLength", "eventTypeCounts"]).first()[0]
    import json
    assert json.loads(value) == {"userId": "u1", "channel": "APP", "purchasePathLength": 4,
                                 "eventTypeCounts": {"PURCHASE": 1, "VIEW_PRODUCT": 3}}


def test_dedup_treats_missing_product_as_product_without_fields(spark):
    from riverbed.operators.events import first_arrivals
    schema = ("event_offset long, topic_partition int, user_id string, channel string, event_type string, event_time long, "
              "product struct<product_id:int,price:double,amount:int>, received_at timestamp")
    import datetime
    t = datetime.datetime(2026, 3, 2)
    rows = [(1, 0, "u", "APP", "VIEW_PRODUCT", 5, None, t), (2, 1, "u", "APP", "VIEW_PRODUCT", 5, (None, None, None), t),
            (3, 0, None, "APP", "VIEW_PRODUCT", 5, (7, None, None), t), (4, 2, None, "APP", "VIEW_PRODUCT", 5, (7, None, None), t),
            (5, 0, "u", "app", "VIEW_PRODUCT", 5, None, t)]
    got = sorted(r["event_offset"] for r in first_arrivals(spark.createDataFrame(rows, schema)).collect())
    assert got == [1, 3, 5]


def test_key_buckets_split_only_hot_keys(spark):
    rows = [(i, "hot") for i in range(0, 400)] + [(i, f"cold{i % 7}") for i in range(400, 435)]
    df = spark.createDataFrame(rows, "seq long, key string")
    out = od.with_key_buckets(df, ["key"], "seq", target_rows=50).toPandas()
    cold = out[out["key"] != "hot"]
    assert set(cold["_bucket"]) == {0}
    hot = out[out["key"] == "hot"].sort_values("seq")
    sizes = hot.groupby("_bucket").size()
    assert len(sizes) >= 6 and sizes.max() <= 60
    assert hot["_bucket"].is_monotonic_increasing
    desc = od.with_key_buckets(df, ["key"], "seq", target_rows=50, descending=True).toPandas()
    assert desc[desc["key"] == "hot"].sort_values("seq", ascending=False)["_bucket"].is_monotonic_increasing


def test_stray_order_values_do_not_leave_a_hot_key_whole(spark):
    rows = [(i, "hot") for i in range(10**12, 10**12 + 1000)] + [(0, "hot"), (10**15, "hot"), (5, "cold"), (None, "hot")]
    out = od.with_key_buckets(spark.createDataFrame(rows, "seq long, key string"), ["key"], "seq", target_rows=50)
    assert max(r["count"] for r in out.groupBy("key", "_bucket").count().collect()) <= 100


def test_equal_polls_are_one_route(spark):
    flows = spark.range(50_000).selectExpr(
        "timestamp_seconds(id * 60) AS polled_at", "explode(array(1, 2)) AS flow_id", "0 AS mode", "'shop' AS database_name",
        "concat('t', flow_id) AS table_name", "'target' AS hbase_table", "'f' AS family", "false AS uppercase_qualifier",
        "10 AS commit_batch", "'id' AS row_key", "IF(flow_id = 2 AND id >= 40000, 1, 2) AS status",
    ).where("NOT (flow_id = 1 AND id BETWEEN 100 AND 199)")  # one flow is missing for a while, the other one stops
    found = rp.flow_routes(flows).selectExpr("flow_id", "status", "unix_timestamp(poll_from) / 60", "unix_timestamp(poll_to) / 60")
    assert sorted(map(tuple, found.collect()), key=lambda r: (r[0], r[2])) == [
        (1, 2, 0, 100), (1, 2, 200, None), (2, 2, 0, 40000), (2, 1, 40000, None)]
