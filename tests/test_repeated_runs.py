"""Jobs that run again on what an earlier run left behind."""

import os
import shutil
import time

from pyspark.sql import functions as F

from riverbed.plans.replication import cell_delete_rows, snapshot_load
from riverbed.sources.tables import stream_table
from riverbed.streaming.runner import BatchFolder, append_files, run_to_end


def test_second_snapshot_replaces_the_first(spark, sf0001, tmp_path):
    goods = spark.read.parquet(f"{sf0001}/goods.parquet")
    cells, changed = str(tmp_path / "cells"), str(tmp_path / "changed")
    goods.withColumn("goods_name", F.lit("renamed")).withColumn("goods_stock", F.lit(1)).write.parquet(f"{changed}/goods.parquet")
    snapshot_load(spark, sf0001, cells)
    kept = cell_delete_rows(spark, sf0001, cells).select("row_key").distinct().count()
    assert kept < goods.count()
    names = snapshot_load(spark, changed, cells).where("qualifier = 'goodsName'")
    assert {r.value for r in names.collect()} == {"renamed"}
    assert names.count() == goods.count()  # rows deleted before the second load are back
    assert cell_delete_rows(spark, sf0001, cells).select("row_key").distinct().count() == kept


def test_files_dated_long_ago_are_read_after_a_restart(spark, tmp_path):
    landing, parts = tmp_path / "t.parquet", tmp_path / "parts"
    landing.mkdir()
    for i in range(2):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(str(parts / str(i)))

    def land(i, age_days):
        source = next((parts / str(i)).glob("part-*.parquet"))
        shutil.copy(source, landing / f"{i}.parquet")
        dated = time.time() - age_days * 86400
        os.utime(landing / f"{i}.parquet", (dated, dated))

    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, age in ((0, 0), (1, 10)):
        land(i, age)
        run_to_end(append_files(stream_table(spark, str(tmp_path), "t"), out, checkpoint))
    assert sorted(r.id for r in spark.read.parquet(out).collect()) == list(range(20))


def test_a_write_looks_only_at_its_own_batch(spark, tmp_path, monkeypatch):
    folder, listed = BatchFolder(str(tmp_path / "batches")), []
    names = BatchFolder._names
    monkeypatch.setattr(BatchFolder, "_names", lambda self, s, path: listed.append(path) or names(self, s, path))
    for batch_id in range(4):
        listed.clear()
        folder.write(spark.range(batch_id, batch_id + 1), batch_id)
        assert [p.rpartition("/")[2] for p in listed] == [f"batch_id={batch_id}"]
    folder.write(spark.range(9), 3)  # a repeated batch adds nothing
    assert folder.read_batch(spark, 3).first()["id"] == 3
    assert folder.read(spark).count() == 4


def test_a_batch_that_failed_half_way_counts_once(spark, tmp_path):
    folder = BatchFolder(str(tmp_path / "batches"))
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder.path}/batch_id=0/attempt=a0")
    folder.write(spark.range(3), 0)
    assert folder.read(spark).count() == 3
