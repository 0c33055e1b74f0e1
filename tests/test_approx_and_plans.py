"""Approximate jobs stay within their error bounds; batch plans stay in the JVM."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverbed.operators import ordered, propensity
from riverbed.operators.journeys import EVENT_TYPES
from riverbed.plans import clickstream, replication, sequences, streams
from riverbed.sources.tables import read_table
from riverbed.streaming.tracker import mark_events


def test_daily_active_users_within_five_percent(spark, sf001):
    approx = {r["day"]: r["approx_users"] for r in clickstream.daily_active_users_approx(spark, sf001).collect()}
    ev = read_table(spark, sf001, "user_events").filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    exact = ev.groupBy(F.date_from_unix_date(F.floor(F.col("event_time") / 86400000).cast("int")).alias("day")).agg(
        F.countDistinct("user_id").alias("n")).collect()
    assert len(exact) == len(approx)
    for r in exact:
        assert approx[r["day"]] >= 1 and abs(approx[r["day"]] - r["n"]) <= 0.05 * r["n"]


def test_heavy_users_cover_the_one_percent_users(spark, sf001):
    ev = read_table(spark, sf001, "user_events").filter(F.col("user_id").isNotNull())
    total = ev.count()
    counts = {r["user_id"]: r["n"] for r in ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["user_id"]: r["approx_events"] for r in clickstream.heavy_users_approx(spark, sf001).collect()}
    for user, n in counts.items():
        if n >= 0.01 * total:
            assert user in got
        if n < 0.005 * total:
            assert user not in got
    for user, v in got.items():
        assert abs(v - counts[user]) <= 0.01 * counts[user]


def test_path_length_quantiles_within_rank_error(spark, sf001):
    paths = clickstream.purchase_paths(spark, sf001).select("channel", "purchase_path_length").toPandas()
    got = clickstream.path_length_quantiles_approx(spark, sf001).collect()
    assert len(got) == paths["channel"].nunique()
    for r in got:
        lengths = paths[paths["channel"] == r["channel"]]["purchase_path_length"]
        n = len(lengths)
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert v in set(lengths)
            assert (lengths <= v).sum() >= (q - 0.01) * n
            assert (lengths < v).sum() <= (q + 0.01) * n


def test_partition_counts_add_up(spark, sf001):
    got = clickstream.partition_counts(spark, sf001).collect()
    assert sum(r["row_count"] for r in got) == read_table(spark, sf001, "user_events").count()
    assert len({r["partition_id"] for r in got}) == len(got)


def test_event_quality_report_has_all_issues(spark, sf0001):
    got = {r["issue"]: r["rows"] for r in clickstream.event_quality_report(spark, sf0001).collect()}
    assert set(got) == {"null_user_id", "null_channel", "null_event_time", "unknown_type", "late", "redelivered"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_paths_window_of_hot_keys_is_partitioned_by_bucket(spark, sf001, monkeypatch):
    monkeypatch.setattr(ordered, "TARGET_BUCKET_ROWS", 50)  # makes busy users hot
    plan = _plan(clickstream.purchase_paths(spark, sf001))
    assert "_bucket" in plan
    assert "SinglePartition" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(sequences.filter_threshold(spark, sf001, limit=3))
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,3)]" in plan


def test_propensity_model_beats_chance_on_holdout(spark, sf001):
    import uuid

    from riverbed.session import checkpoint_root

    path = f"{checkpoint_root(spark)}/tests/propensity/{uuid.uuid4().hex}"
    scores = clickstream.purchase_propensity_model(spark, sf001, model_path=path)
    rows = scores.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert rows["n"] > 0 and 0.0 <= rows["lo"] and rows["hi"] <= 1.0
    assert spark.read.parquet(f"{path}/report").first()["holdout_auc"] >= 0.60
    assert scores.select("event_offset").distinct().count() == rows["n"]
    assert_reloaded_model_scores_a_stream(spark, sf001, path)


def assert_reloaded_model_scores_a_stream(spark, data_dir, path):
    """Equal features get equal scores, twice over, from nothing but the saved model."""
    first, second = (streams.purchase_propensity_scoring(spark, data_dir, model_path=path) for _ in range(2))
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0
    marked = mark_events(read_table(spark, data_dir, "event_messages")).where(F.col("valid") & F.col("etype").isin(EVENT_TYPES))
    hour = F.floor(F.col("eventTime") / 3_600_000)
    same = marked.join(first, "msg_offset").groupBy("userId", "channel", "productId", hour % 24, F.floor(hour / 24) % 7)
    assert same.agg((F.max("score") - F.min("score")).alias("apart")).agg(F.max("apart")).first()[0] == 0
    assert first.count() == marked.count() and first.where("score is null or score < 0 or score > 1").count() == 0


def test_route_coverage_adds_up(spark, sf001):
    cov = replication.cdc_route_coverage(spark, sf001).collect()
    assert all(r["messages"] == r["routed"] + r["no_flow"] + r["flow_not_running"] for r in cov)
    assert sum(r["routed"] for r in cov) == replication.cdc_route(spark, sf001).count()
    from riverbed.sources.topics import decode_changes
    assert sum(r["messages"] for r in cov) == decode_changes(read_table(spark, sf001, "change_messages")).count()


def test_rule_coverage_adds_up(spark, sf001):
    cov = {r["channel"]: r for r in clickstream.rule_coverage(spark, sf001).collect()}
    paths = clickstream.purchase_paths(spark, sf001).groupBy("channel").count().collect()
    alerts = {r["channel"]: r["count"] for r in clickstream.purchase_path_alerts(spark, sf001).groupBy("channel").count().collect()}
    assert {r["channel"]: r["count"] for r in paths} == {c: r["paths"] for c, r in cov.items()}
    for c, r in cov.items():
        assert r["paths_with_rule"] + r["paths_without_rule"] == r["paths"]
        assert alerts.get(c, 0) <= r["paths_with_rule"]


def test_propensity_rows_are_not_cached_besides_the_regression_s_own_blocks(spark, monkeypatch):
    import uuid

    from riverbed.session import checkpoint_root

    stored, fit = [], propensity.LogisticRegression.fit
    monkeypatch.setattr(propensity.LogisticRegression, "fit", lambda self, rows: stored.append(rows.storageLevel) or fit(self, rows))
    rows = [(float(i % 3 == 0), f"c{i % 3}", f"u{i % 7}", "none", str(i % 24), str(i % 7)) for i in range(200)]
    train = spark.createDataFrame(rows, ["label", *propensity.feature_columns()])
    model = propensity.fit(train, f"{checkpoint_root(spark)}/tests/propensity/{uuid.uuid4().hex}")
    assert [s.useMemory or s.useDisk for s in stored] == [False]
    assert {r.label for r in model.score(train).where("score > 0.5").collect()} == {1.0}


def test_propensity_rows_are_dealt_out_evenly_to_the_regression(spark, monkeypatch):
    import uuid

    from riverbed.session import checkpoint_root

    sizes, fit = [], propensity.LogisticRegression.fit
    monkeypatch.setattr(propensity, "TASK_ROWS", 50, raising=False)
    monkeypatch.setattr(propensity.LogisticRegression, "fit", lambda self, rows: sizes.extend(rows.rdd.glom().map(len).collect()) or fit(self, rows))
    rows = [(float(i % 3 == 0), f"c{i % 3}", "busy" if i % 4 else f"u{i}", "none", str(i % 24), str(i % 7)) for i in range(200)]
    train = spark.createDataFrame(rows, ["label", *propensity.feature_columns()]).coalesce(1)
    propensity.fit(train, f"{checkpoint_root(spark)}/tests/propensity/{uuid.uuid4().hex}")
    assert sum(sizes) == 200 and len(sizes) == 4 and max(sizes) <= 55
