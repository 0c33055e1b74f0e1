"""Samples by hash."""

from pyspark.sql import functions as F

from riverbed.llm.frames import hashed_sample


def test_a_sample_is_the_rows_of_the_smallest_hashes(spark):
    rows = spark.range(20_000).withColumn("text", F.lit("x"))
    for count in (1, 50, 30_000):
        want = [r.id for r in rows.orderBy(F.xxhash64("id"), "id").limit(count).collect()]
        assert [r.id for r in hashed_sample(rows, count, "id").collect()] == want
    assert hashed_sample(rows.limit(0), 5, "id").count() == 0
