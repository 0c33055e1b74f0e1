"""Language identification with interpolated Kneser-Ney character models.

Four-character sequences are counted for every language over all training
documents. Kneser-Ney smoothing turns the counts into log probabilities, which
stand in sorted arrays of sequence codes with one column for each language.
The language with the lowest mean cross-entropy wins; a text whose best
cross-entropy is far above that of the language's own texts is marked.

A model too large for one machine stays in tables. Tasks then hold only its
most frequent sequences, and the others are looked up by joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import written
from riverbed.llm.frames import hashed_sample
from riverbed.llm.textbytes import blocks
from riverbed.sources.tables import read_table

ORDER = 4
DISCOUNT = 0.75
#: Probabilities (sequences times languages) that a task holds; a larger model stays in tables.
TASK_VALUES = 4_000_000
#: Labelled documents on which confidence and rejection are calibrated, in the order of their ids' hashes.
CALIBRATION_DOCS = 2000
UNKNOWN = "und"

_BITS = np.uint64(16)
_SPACE = 32


def letter_table() -> np.ndarray:
    """For each character code up to 0xFFFF its lower case if it is a letter or mark, else a space."""
    low = [c.lower() if (c := chr(i)).isalpha() else " " for i in range(0x10000)]
    return np.array([ord(c) if len(c) == 1 else i for i, c in enumerate(low)], dtype=np.uint64)


LETTERS = letter_table()


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all four-character sequences of letters and single spaces, and the row of each.

    Every text starts and ends with a space; texts without a letter have none.
    Characters beyond 0xFFFF share the codes of the lower ones.
    """
    joined = " \n".join([*(t or "" for t in texts), ""])  # the line feed becomes the next text's first space
    codes = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
    ends = np.cumsum([len(t or "") + 2 for t in texts])
    letters = LETTERS[codes & 0xFFFF]
    kept = np.ones(len(codes), dtype=bool)
    kept[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE)
    at = np.flatnonzero(kept)
    letters = letters[at]
    if len(letters) < ORDER:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    found = letters[ORDER - 1 :].copy()
    for k in range(1, ORDER):
        found |= letters[ORDER - 1 - k : len(letters) - k] << np.uint64(16 * k)
    return found, np.searchsorted(ends, at[ORDER - 1 :], side="right")


def count_sequences(labelled: DataFrame) -> DataFrame:
    """``lang``, ``code`` and ``n`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in blocks(batches, "text", 1 << 20):
            codes, rows = sequences(batch.column("text").to_pylist())
            names, number = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            for i, name in enumerate(names):
                new = np.unique(codes[number[np.minimum(rows, len(number) - 1)] == i], return_counts=True)
                old = total.get(name, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
                both, at = np.unique(np.concatenate([old[0], new[0]]), return_inverse=True)
                total[name] = both, np.bincount(at, np.concatenate([old[1], new[1]]), len(both)).astype(np.int64)
        for name, (codes, n) in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(n)],
                                             names=["lang", "code", "n"])

    rows = labelled.select("text", "lang").mapInArrow(count, "lang string, code long, n long")
    return rows.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def without_letters(texts: list[str | None]) -> np.ndarray:
    return np.array([not any(map(str.isalpha, t or "")) for t in texts], dtype=bool)


@dataclass
class LanguageModel:
    """Sorted codes and log probabilities (one column for each language), from long to short sequences."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    floor: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sharpness: float = 20.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModel:
        """Kneser-Ney: shorter sequences count the distinct characters before them, not their occurrences."""
        languages = sorted(counts["lang"].unique())
        model = cls(languages, limits=np.full(len(languages), np.inf))
        if not languages:
            return model
        all_codes = [np.unique(counts["code"].to_numpy().view(np.uint64))]
        for _ in range(ORDER - 1):  # drop the first character
            all_codes.append(np.unique(all_codes[-1] & np.uint64((1 << 16 * (ORDER - len(all_codes))) - 1)))
        tables = [np.zeros((len(codes), len(languages))) for codes in all_codes]
        alphabet = len(all_codes[-1]) + 1
        model.floor = np.full(len(languages), np.log(1 / alphabet))
        for column, language in enumerate(languages):
            own = counts[counts["lang"] == language]
            levels = [(own["code"].to_numpy().view(np.uint64), own["n"].to_numpy().astype(float))]
            for k in range(1, ORDER):
                codes, n = np.unique(levels[-1][0] & np.uint64((1 << 16 * (ORDER - k)) - 1), return_counts=True)
                levels.append((codes, n.astype(float)))
            lower = None
            for k in range(ORDER - 1, -1, -1):
                codes, wanted = levels[k], all_codes[k]
                order = np.argsort(codes[0])
                known, n = codes[0][order], codes[1][order]
                before, at = np.unique(known >> _BITS, return_inverse=True)
                totals, kinds = np.bincount(at, n), np.bincount(at)
                shorter = np.full(len(wanted), 1 / alphabet) if lower is None else lower[
                    np.searchsorted(all_codes[k + 1], wanted & np.uint64((1 << 16 * (ORDER - 1 - k)) - 1))]
                spot = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                seen = np.where(known[spot] == wanted, np.maximum(n[spot] - DISCOUNT, 0), 0)
                prefix = np.minimum(np.searchsorted(before, wanted >> _BITS), len(before) - 1)
                met = before[prefix] == wanted >> _BITS
                lower = np.where(met, (seen + DISCOUNT * kinds[prefix] * shorter) / totals[prefix], shorter)
                tables[k][:, column] = np.log(lower)
        model.levels = [(codes, table.astype(np.float32)) for codes, table in zip(all_codes, tables, strict=True)]
        return model

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability of each text under each language, and the number of its sequences."""
        codes, rows = sequences(texts)
        out = np.zeros((len(texts), len(self.languages)))
        order = np.argsort(codes)  # neighbours in the tables are then read together
        codes, rows = codes[order], rows[order]
        left = np.ones(len(codes), dtype=bool)
        logs = np.tile(self.floor.astype(np.float32), (len(codes), 1))
        for k, (known, table) in enumerate(self.levels):
            todo = np.flatnonzero(left)
            wanted = codes[todo] & np.uint64((1 << 16 * (ORDER - k)) - 1)
            spot = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            hit = known[spot] == wanted
            logs[todo[hit]] = table[spot[hit]]
            left[todo[hit]] = False
        n = np.bincount(rows, minlength=len(texts))[: len(texts)]
        for column in range(len(self.languages)):
            out[:, column] = -np.bincount(rows, logs[:, column], len(texts))[: len(texts)]
        return out / np.maximum(n, 1)[:, None], n

    def calibrate(self, entropy: np.ndarray, n: np.ndarray, languages: list[str]) -> None:
        """Choose how sharply margins turn into scores, and each language's limit for its own texts.

        Takes the ``cross_entropy`` of texts and their true languages.
        """
        truth = np.array([self.languages.index(x) if x in self.languages else -1 for x in languages], dtype=int)
        rows = np.flatnonzero((n > 20) & (truth >= 0))
        if not len(rows):
            return

        def loss(sharpness: float) -> float:
            shares = self._shares(entropy[rows], sharpness)
            return -np.mean(np.log(np.maximum(shares[np.arange(len(rows)), truth[rows]], 1e-9)))

        self.sharpness = min((2.0**k for k in range(0, 8)), key=loss)
        for column in range(len(self.languages)):
            own = entropy[rows[truth[rows] == column], column]
            if len(own) >= 20:
                self.limits[column] = own.mean() + 6 * own.std() + 0.1

    @staticmethod
    def _shares(entropy: np.ndarray, sharpness: float) -> np.ndarray:
        odds = np.exp(-sharpness * (entropy - entropy.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score and whether the text is unlike the language's own; without letters ``und`` and 0."""
        if not self.languages:
            return pd.DataFrame({"language": [UNKNOWN] * len(texts), "score": 0.0, "rejected": True})
        return self.judge(self.cross_entropy(texts)[0], without_letters(texts))

    def judge(self, entropy: np.ndarray, empty: np.ndarray) -> pd.DataFrame:
        """The same from the texts' cross-entropies and whether they are without letters."""
        best = entropy.argmin(axis=1)
        return pd.DataFrame({
            "language": np.where(empty, UNKNOWN, np.array(self.languages, dtype=object)[best]),
            "score": np.where(empty, 0.0, self._shares(entropy, self.sharpness).max(axis=1)),
            "rejected": empty | (entropy.min(axis=1) > self.limits[best]),
        })


def _suffix(code: str, k: int) -> Column:
    """A sequence without its first ``k`` characters."""
    return F.col(code).bitwiseAND(F.lit((1 << 16 * (ORDER - k)) - 1)) if k else F.col(code)


def probability_tables(counts: DataFrame, languages: list[str]) -> list[DataFrame]:
    """``code`` and ``p``, its probability in each language, from long to short sequences; the same as ``LanguageModel.fit``."""
    width = len(languages)

    def weigh(rows: pa.Table) -> pa.Table:
        lang, n = rows["lang"].to_numpy(), rows["n"].to_numpy().astype(float)
        codes, at = np.unique(rows["code"].to_numpy().view(np.uint64), return_inverse=True)
        before, group = np.unique(codes >> _BITS, return_inverse=True)
        own, totals, kinds = np.zeros((len(codes), width)), np.zeros((len(before), width)), np.zeros((len(before), width))
        own[at, lang] = np.maximum(n - DISCOUNT, 0)
        np.add.at(totals, (group[at], lang), n)
        np.add.at(kinds, (group[at], lang), 1)
        rest = np.where(totals > 0, DISCOUNT * kinds / np.maximum(totals, 1), 1)[group]
        ends = np.arange(len(codes) + 1, dtype=np.int32) * width
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel())) for x in (own / np.maximum(totals, 1)[group], rest)]
        return pa.Table.from_arrays([pa.array(codes.view(np.int64)), *lists], names=["code", "own", "rest"])

    number = F.array_position(F.lit(languages), F.col("lang")).cast("long") - 1
    levels = [counts.select(number.alias("lang"), "code", "n")]
    for k in range(1, ORDER):
        levels.append(written(levels[-1].groupBy("lang", _suffix("code", k).alias("code")).agg(F.count("*").alias("n")), "sequences"))
    alphabet = levels[-1].select("code").distinct().count() + 1
    tables: list[DataFrame] = []
    for k in range(ORDER - 1, -1, -1):
        # Sequences that differ only in the last character are weighed together.
        shards = levels[k].count() * width // TASK_VALUES * 4 + 8
        shard = F.pmod(F.xxhash64(F.shiftrightunsigned("code", 16)), F.lit(shards))
        found = levels[k].groupBy(shard).applyInArrow(weigh, "code long, own array<double>, rest array<double>")
        if tables:
            found = found.join(tables[0].toDF("suffix", "shorter"), _suffix("code", k + 1) == F.col("suffix"))
        else:
            found = found.withColumn("shorter", F.array_repeat(F.lit(1 / alphabet), width))
        p = F.zip_with("own", F.zip_with("rest", "shorter", lambda x, y: x * y), lambda x, y: x + y)
        tables.insert(0, written(found.select("code", p.alias("p")), "probabilities"))
    return tables


@dataclass
class StoredModel:
    """A model in tables; ``frequent`` has the languages, limits and the most frequent long sequences."""

    frequent: LanguageModel
    tables: list[DataFrame]

    @classmethod
    def fit(cls, counts: DataFrame, languages: list[str]) -> StoredModel:
        tables = probability_tables(counts, languages)
        most = counts.groupBy("code").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "code").limit(TASK_VALUES // (2 * len(languages)))
        rows = tables[0].join(most, "code").select("code", "p").toArrow()
        codes = rows["code"].to_numpy().view(np.uint64)
        logs = np.log(rows["p"].combine_chunks().flatten().to_numpy()).reshape(-1, len(languages)).astype(np.float32)
        order = np.argsort(codes)
        floor = np.full(len(languages), -np.log(tables[-1].count() + 1))
        return cls(LanguageModel(languages, [(codes[order], logs[order])], floor, limits=np.full(len(languages), np.inf)), tables)

    def cross_entropy(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``lang``, ``empty``, number of sequences ``n`` and ``entropy`` in each language, for every row of ``docs``."""
        sent, width = docs.sparkSession.sparkContext.broadcast(self.frequent.levels[0]), len(self.frequent.languages)

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, table = sent.value
            for batch in blocks(batches, "text", 1 << 20):
                texts = batch.column("text").to_pylist()
                codes, rows = sequences(texts)
                spot = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hit = known[spot] == codes
                sums = np.stack([np.bincount(rows[hit], table[spot[hit], k], len(texts))[: len(texts)] for k in range(width)], axis=1)
                order = np.argsort(rows[~hit], kind="stable")
                ends = np.searchsorted(rows[~hit][order], np.arange(len(texts) + 1)).astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(ends), pa.array(codes[~hit][order][: ends[-1]].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("row"), batch.column("doc_id"), batch.column("lang"), pa.array(without_letters(texts)),
                    pa.array(np.bincount(rows, minlength=len(texts))[: len(texts)]), pa.array(sums.tolist(), pa.list_(pa.float64())), others],
                    names=["row", "doc_id", "lang", "empty", "n", "sums", "others"])

        numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "lang", "text")
        found = written(numbered.mapInArrow(
            score, "row long, doc_id long, lang string, empty boolean, n long, sums array<double>, others array<long>"), "scored")
        others = found.select("row", F.explode("others").alias("code")).groupBy("row", "code").agg(F.count("*").alias("times"))
        logs = others.select("code").distinct()
        for k, table in enumerate(self.tables):
            logs = logs.join(table.toDF(f"code_{k}", f"p_{k}"), _suffix("code", k) == F.col(f"code_{k}"), "left")
        floor = F.array_repeat(F.lit(float(np.exp(self.frequent.floor[0]))), width)
        logs = logs.select("code", F.coalesce(*(f"p_{k}" for k in range(ORDER)), floor).alias("p"))
        more = others.join(logs, "code").groupBy("row").agg(
            F.array(*(F.sum(F.col("times") * F.log(F.col("p")[k])) for k in range(width))).alias("more"))
        total = F.when(F.col("more").isNull(), F.col("sums")).otherwise(F.zip_with("sums", "more", lambda x, y: x + y))
        return found.join(more, "row", "left").select(
            "doc_id", "lang", "empty", "n", F.transform(total, lambda x: -x / F.greatest("n", F.lit(1))).alias("entropy"))


def fit_language_model(labelled: DataFrame) -> LanguageModel | StoredModel:
    """Learn from ``doc_id``, ``text`` and ``lang``; rows without a text or language are left out."""
    labelled = labelled.where("text is not null and lang is not null")
    counts = written(count_sequences(labelled), "counts")
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    sample = hashed_sample(labelled.select("doc_id", "text", "lang"), CALIBRATION_DOCS, "doc_id")
    if counts.count() * len(languages) > TASK_VALUES:
        stored = StoredModel.fit(counts, languages)
        rows = stored.cross_entropy(sample).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
        stored.frequent.calibrate(np.array([r.entropy for r in rows]), np.array([r.n for r in rows]), [r.lang for r in rows])
        return stored
    model = LanguageModel.fit(counts.toPandas())
    if model.languages:
        texts = sample.toArrow()
        model.calibrate(*model.cross_entropy(texts["text"].to_pylist()), texts["lang"].to_pylist())
    return model


FOUND = "doc_id long, language string, score double, rejected boolean"


def identify_languages(docs: DataFrame, model: LanguageModel | StoredModel) -> DataFrame:
    """``doc_id``, ``language``, ``score`` and ``rejected`` of every row of ``docs``."""
    def rows(batch: pa.RecordBatch, found: pd.DataFrame) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(found[c]) for c in ("language", "score", "rejected"))],
                                          names=["doc_id", "language", "score", "rejected"])

    if isinstance(model, StoredModel):
        frequent = model.frequent
        judge = LanguageModel(frequent.languages, sharpness=frequent.sharpness, limits=frequent.limits)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    entropy = batch.column("entropy").flatten().to_numpy().reshape(batch.num_rows, -1)
                    yield rows(batch, judge.judge(entropy, batch.column("empty").to_numpy(zero_copy_only=False)))

        texts = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"))
        return model.cross_entropy(texts).select("doc_id", "empty", "entropy").mapInArrow(choose, FOUND)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            yield rows(batch, model.predict(batch.column("text").to_pylist()))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, FOUND)


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, from a model that learns from three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")

    held = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    found = identify_languages(docs, fit_language_model(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")
