"""Removal of lines that many documents share, kept reversible by exact reference counts.

``LineIndex`` logs which document holds which line, so documents can be added
and taken out later. Lines held by enough documents are also kept in cuckoo
filters, one for each shard of the key space: a document's lines are probed
there first, and only hits are joined with the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.cuckoo import CuckooFilter
from riverbed.llm.frames import fresh, let
from riverbed.llm.textbytes import blocks
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
KEY = ["key_high", "key_low"]
KEYS_PER_SHARD = 200_000
#: Share of a filter's slots in use from which it is built anew, larger.
FULL = 0.7
#: Filters are sent to all tasks up to this size in all; beyond it every line goes to the exact join.
FILTER_BYTES = 32 << 20


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: bytes) -> bytes | None:
    """A 128-bit key of the stripped line with A-Z as a-z, or null for one under ``MIN_CHARS`` characters."""
    bare = line.strip(b" \t\n\x0b\f\r").lower()
    if len(bare) < 4 * MIN_CHARS and len(bare.decode()) < MIN_CHARS:
        return None
    return hashlib.md5(bare, usedforsecurity=False).digest()


HELD = "doc_id long, version long, line int, key_high long, key_low long"


def held_lines(docs: DataFrame, probe: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Number and key of every line that is long enough, with its document's id and its text's hash ``version``.

    ``probe`` says for an array of keys which lines are wanted.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows, lines, keys = [], [], []
            for row, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                for number, line in enumerate((text or b"").split(b"\n")):
                    if key := line_key(line):
                        rows.append(row)
                        lines.append(number)
                        keys.append(key)
            pairs = np.frombuffer(b"".join(keys), dtype=np.int64).reshape(-1, 2)
            kept = np.flatnonzero(probe(pairs)) if probe else np.arange(len(pairs))
            at = pa.array(np.array(rows, dtype=np.int64)[kept])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(at), batch.column("version").take(at), pa.array(np.array(lines, dtype=np.int32)[kept]),
                pa.array(pairs[kept, 0]), pa.array(pairs[kept, 1])], names=["doc_id", "version", "line", "key_high", "key_low"])

    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version"))
    return known.mapInArrow(found, HELD)


def _update_filter(key: tuple, old: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """One shard's filter after its keys became (1) or ceased to be (0) repeated."""
    shard = int(key[0])
    added = changes.loc[changes["repeated"], "hash"].to_numpy()
    if len(old):
        found = CuckooFilter.from_bytes(old["filter"].iloc[0])
        found.delete(changes.loc[~changes["repeated"], "hash"].to_numpy())
    else:
        found = CuckooFilter.empty(2 * len(added))
    if not found.insert(added):
        raise RuntimeError(f"filter of shard {shard} is full")
    return pd.DataFrame({"shard": [shard], "filter": [found.to_bytes()]})


class LineIndex:
    """Which lines are held by how many documents, in ``folder``, at a ``version``.

    Each ``insert`` and ``delete`` writes the next version beside the earlier
    ones. A document without an id has no part in the counts and keeps its
    lines; repeated rows of one id count as one document.
    """

    def __init__(self, spark: SparkSession, folder: str, version: int = 0, shards: int = 0, min_docs: int = MIN_DOCS):
        self.spark, self.folder, self.version, self.shards, self.min_docs = spark, folder, version, shards, min_docs

    def insert(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take out documents, given as they were inserted."""
        self._change(docs, -1)

    def repeated(self) -> DataFrame:
        """Key, number of documents and largest document id of lines in ``min_docs`` documents or more."""
        return self.spark.read.parquet(f"{self.folder}/repeated/{self.version}")

    def _change(self, docs: DataFrame, step: int) -> None:
        self.version += 1
        held_lines(docs).select(*KEY, "doc_id").distinct().withColumn("step", F.lit(step)).write.parquet(
            f"{self.folder}/holders/{self.version}")
        holders = self.spark.read.parquet(*(f"{self.folder}/holders/{v}" for v in range(1, self.version + 1)))
        if self.version > 1:
            holders = holders.groupBy(*KEY, "doc_id").agg(F.sum("step").alias("step")).where("step > 0")
        counts = holders.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        counts.where(F.col("n_docs") >= self.min_docs).write.parquet(f"{self.folder}/repeated/{self.version}")
        self._update_filters()

    def _update_filters(self) -> None:
        """Apply what changed to each filter; one that gets full is built anew from all repeated lines of its shard.

        Once shards hold twice their share of lines, there are more of them and all filters are new.
        """
        now = self.repeated().select(*KEY, F.lit(True).alias("repeated"))
        count, old = now.count(), self.spark.createDataFrame([], "shard long, filter binary")
        dealt_anew = not self.shards or count > 2 * KEYS_PER_SHARD * self.shards
        if dealt_anew:
            self.shards = count // KEYS_PER_SHARD + 1
        shard = F.pmod("key_low", F.lit(self.shards))
        if self.version > 1 and not dealt_anew:
            old = self.spark.read.parquet(f"{self.folder}/filters/{self.version - 1}")
            before = self.spark.read.parquet(f"{self.folder}/repeated/{self.version - 1}").select(*KEY)
            slots = F.length("filter") / 2
            full = [r.shard for r in now.groupBy(shard.alias("shard")).count().join(old, "shard").where(F.col("count") > FULL * slots).collect()]
            old = old.where(~F.col("shard").isin(full))
            now = now.where(shard.isin(full)).union(now.where(~shard.isin(full)).join(before, KEY, "left_anti")).union(
                before.where(~shard.isin(full)).join(now, KEY, "left_anti").withColumn("repeated", F.lit(False)))
        changes = now.select(shard.alias("shard"), F.col("key_high").alias("hash"), "repeated")
        old.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
            _update_filter, "shard long, filter binary").write.parquet(f"{self.folder}/filters/{self.version}")

    def _probe(self) -> Callable[[np.ndarray], np.ndarray] | None:
        """A test of key arrays against the filters, or nothing if these are too large to send to every task."""
        filters = self.spark.read.parquet(f"{self.folder}/filters/{self.version}")
        if (filters.agg(F.sum(F.length("filter"))).first()[0] or 0) > FILTER_BYTES:
            return None
        sent, shards = self.spark.sparkContext.broadcast({r.shard: bytes(r.filter) for r in filters.collect()}), self.shards

        def hits(keys: np.ndarray) -> np.ndarray:
            found, shard = np.zeros(len(keys), dtype=bool), keys[:, 1] % shards
            for number in np.unique(shard):
                if number in sent.value:
                    rows = shard == number
                    found[rows] = CuckooFilter.from_bytes(sent.value[number]).contains(keys[rows, 0])
            return found

        return hits

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` with struct column ``cleaned``: kept ``text``, ``n_lines`` before and ``n_dropped``.

        A repeated line stays only in the document with the largest id among
        its holders, with all of its occurrences there.
        """
        name, version, dropped = fresh(docs, "cleaned"), fresh(docs, "line_version"), fresh(docs, "line_drops")
        hits = held_lines(docs, self._probe())
        drops = hits.join(self.repeated(), KEY).where("doc_id <> last_doc").groupBy("doc_id", "version").agg(
            F.collect_set("line").alias(dropped)).select(F.col("doc_id").alias(version + "_id"), F.col("version").alias(version), dropped)
        joined = docs.join(drops, (docs["doc_id"] == drops[version + "_id"]) & (F.xxhash64(docs["text"]) == drops[version]), "left")
        lines, gone = lines_of(docs["text"]), F.coalesce(F.col(dropped), F.array().cast("array<int>"))
        kept = let(lines, lambda all_: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), gone), lambda i: F.get(all_, i)))
        text = F.when(F.col(dropped).isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.array_join(kept, "\n"))
        return joined.select(*(docs[c] for c in docs.columns), F.struct(
            text.alias("text"), F.size(lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped")).alias(name))


def line_index(docs: DataFrame) -> LineIndex:
    """An index of ``docs`` in a new shared folder."""
    index = LineIndex(docs.sparkSession, scratch_path(docs.sparkSession, "lines"))
    index.insert(docs.select("doc_id", "text"))
    return index


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; a text that loses all its lines becomes empty."""
    name = fresh(docs, "cleaned")
    found = line_index(docs).clean(docs)
    text = F.when(F.col(name)["n_dropped"] > 0, F.col(name)["text"]).otherwise(F.col("text"))
    return found.withColumn("text", text).drop(name)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it has and loses, and a digest of what it keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = line_index(docs).clean(docs)
    return found.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped",
                        F.sha2(F.encode("cleaned.text", "UTF-8"), 256).alias("kept_sha256"))
