"""A text quality classifier: naive Bayes feature weights under a linear support vector machine.

Features are the one- to three-byte sequences that a text holds, hashed into a
fixed number of slots. Each is scaled by how much more often it occurs in good
texts than in bad ones, a statistic over all labelled documents. The linear
hinge-loss model over the scaled features is then fitted by dual coordinate
descent on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.frames import fresh, hashed_sample
from riverbed.llm.textbytes import blocks, text_bytes
from riverbed.operators.joins import broadcast_if_small
from riverbed.sources.tables import read_table

SLOT_BITS = 17
SLOTS = 1 << SLOT_BITS
#: Labelled documents of each class that the linear model is fitted on, at most, in the order of their ids' hashes.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.7


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of every text, joined, and the offset of each text's first one."""
    data, offsets = text_bytes(texts)
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    code = data.astype(np.uint64)
    found = [row << np.uint64(SLOT_BITS) | (code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)]
    for size in (2, 3):
        if len(data) >= size:
            code = code[:-1] << np.uint64(8) | data[size - 1 :]
            slots = (code + np.uint64(size << 32)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)
            whole = row[: len(code)] == row[size - 1 :]  # inside one text
            found.append((row[: len(code)] << np.uint64(SLOT_BITS) | slots)[whole])
    keys = np.unique(np.concatenate(found))
    starts = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(SLOT_BITS))
    return (keys & np.uint64(SLOTS - 1)).astype(np.int32), starts


def slot_counts(labelled: DataFrame) -> np.ndarray:
    """In how many texts of class 0 and 1 each slot occurs, over all labelled texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, SLOTS), dtype=np.int64)
        for batch in blocks(batches, "text"):
            slots, starts = features(batch.column("text"))
            label = np.repeat(np.asarray(batch.column("label")), np.diff(starts))
            total += np.bincount(label.astype(np.int64) * SLOTS + slots, minlength=2 * SLOTS).reshape(2, SLOTS)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], names=["slot", "bad", "good"])

    sums = labelled.select("text", "label").mapInArrow(count, "slot long, bad long, good long").groupBy("slot").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()  # at most SLOTS rows
    total = np.zeros((2, SLOTS))
    total[:, sums["slot"].to_numpy(dtype=np.int64)] = sums[["bad", "good"]].to_numpy().T
    return total


@dataclass
class QualityModel:
    """``weights`` of present slots, already scaled, and a logistic curve over the mean-scaled margin."""

    weights: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (0.0, 0.0)

    def margins(self, texts: pa.Array) -> np.ndarray:
        slots, starts = features(texts)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots])])
        return (sums[starts[1:]] - sums[starts[:-1]]) / np.sqrt(np.maximum(np.diff(starts), 1)) + self.bias

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.margins(texts) + self.scale[1], -30, 30)))


def dual_descent(rows: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights that minimise half their square plus ``cost`` times the hinge losses; labels are -1 and 1.

    One dual variable at a time is solved exactly, within [0, cost]. The last
    slot is a constant for the bias.
    """
    weights, dual = np.zeros(SLOTS + 1), np.zeros(len(rows))
    norms = np.array([v @ v for v in values])
    rng = np.random.default_rng(5)
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slope = labels[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost)
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * labels[i] * values[i]
                dual[i] = new
    return weights


def fit_quality_model(labelled: DataFrame, sample: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1). Without both labels every text scores 0.5."""
    counts = slot_counts(labelled) + 1.0
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    bad, good = (labelled.where(F.col("label") == c).count() for c in (0, 1))
    picked = [hashed_sample(labelled.where(F.col("label") == c), sample, "doc_id", total).select("text", "label").toArrow()
              for c, total in ((0, bad), (1, good))]
    if not all(t.num_rows for t in picked):
        return QualityModel(np.zeros(SLOTS))
    rows, values, labels = [], [], []
    for table in picked:
        for batch in blocks(iter(table.combine_chunks().to_batches()), "text"):
            slots, starts = features(batch.column("text"))
            for a, b in zip(starts, starts[1:]):
                rows.append(np.append(slots[a:b], SLOTS))
                values.append(np.append(ratio[slots[a:b]] / np.sqrt(max(b - a, 1)), 1.0))
            labels += batch.column("label").to_pylist()
    signs = np.where(np.array(labels) == 1, 1.0, -1.0)
    held = np.arange(len(rows)) % 5 == 4
    fitted = np.flatnonzero(~held)
    share = good / max(good + bad, 1)
    weights = dual_descent([rows[i] for i in fitted], [values[i] for i in fitted], signs[fitted])
    margins = np.array([weights[r] @ v for r, v in zip(rows, values)])
    return QualityModel(ratio * weights[:-1], float(weights[-1]), calibrate(margins[held], signs[held] > 0, share))


def calibrate(margins: np.ndarray, good: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to the share of good texts, where ``share`` of all are good."""
    a, b = 1.0, 0.0
    weight = np.where(good, share / max(good.sum(), 1), (1 - share) / max((~good).sum(), 1))
    target = np.where(good, 0.98, 0.02)
    for _ in range(3000):
        error = weight * (1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30))) - target)
        a, b = a - 2.0 * np.sum(error * margins), b - 2.0 * np.sum(error)
    return float(max(a, 0.0)), float(b)


def scorer(model: QualityModel) -> Callable[[pa.Array], pa.Array]:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [model.scores(b.column(0)) for b in blocks(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text")]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))
    return score


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` from 0 to 1; a null text scores as an empty one."""
    return docs.withColumn(fresh(docs, "quality_score"), scorer(model)("text"))


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score from a model that learns from three quarters of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    labels = read_table(spark, data_dir, "labels").where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label"))
    model = fit_quality_model(docs.where(~held).join(broadcast_if_small(labels), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held, F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
