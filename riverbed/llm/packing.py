"""Packing of documents into training sequences, with related documents side by side.

Documents are tokenized once into a shared table. Token frequencies over all
documents weigh a BM25 inverted index, built for one shard of documents at a
time. Before that, documents are sorted by the rarest of their heaviest tokens,
so that related ones meet in a shard wherever they were stored. A seed document starts each window; the index returns its best unused
neighbours, which fill the window in turn. What no longer fits of a document
starts the next window.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from riverbed.llm.byte_bpe import read_ranks
from riverbed.llm.textbytes import blocks
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

#: Cuts texts exactly as ``byte_bpe.SPLIT_PATTERN``. Words stand first and all plain choices in one group, which the tokenizer matches faster.
FAST_SPLIT_PATTERN = r"""(?: ?\p{L}+|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
WINDOW = 2048
END_OF_DOCUMENT = 1
#: Bytes of token ids (two for each) in one shard of the index.
SHARD_BYTES = 2 << 20
#: BM25: saturation of repeated tokens, and how much long documents are held back.
K1, B = 1.2, 0.75
#: A seed's tokens of the highest weight that are looked up.
QUERY_TOKENS = 24
#: A document's tokens of the highest weight, the rarest of which say where it is sorted.
TOPIC_TOKENS = 8


def tokenize(docs: DataFrame, ranks: dict[bytes, int], end: int = END_OF_DOCUMENT) -> DataFrame:
    """``doc_id`` and ``ids``, unsigned 16-bit little-endian, with ``end`` last; a null text has only that."""
    if max(ranks.values()) >= 1 << 16:
        raise ValueError("ids must fit in 16 bits")
    sent, last = docs.sparkSession.sparkContext.broadcast(ranks), end.to_bytes(2, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids come as arrays only from an encoding that has a special token; none is allowed, so its string is plain text too.
        special = {"<|end|>": max(sent.value.values()) + 1}
        encoder = tiktoken.Encoding("ranks", pat_str=FAST_SPLIT_PATTERN, mergeable_ranks=sent.value, special_tokens=special)
        for batch in blocks(batches, "text"):
            ids = [encoder.encode_to_numpy(t or "", disallowed_special=()).astype("<u2").tobytes() + last for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _tokens(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(x, dtype="<u2") for x in batch.column("ids").to_pylist()]


def _postings(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (token, document) pairs, by token, with the number of occurrences."""
    kind, bits = (np.uint32, 16) if len(docs) <= 1 << 16 else (np.uint64, 32)  # the narrower, the faster to sort
    joined = np.concatenate(docs).astype(kind) << kind(bits) | np.repeat(np.arange(len(docs), dtype=kind), [len(d) for d in docs])
    joined.sort()
    first = np.flatnonzero(np.diff(joined, prepend=~joined[:1]))
    pairs = joined[first].astype(np.int64)
    return pairs >> bits, pairs & ((1 << bits) - 1), np.diff(first, append=len(joined))


def token_weights(tokens: DataFrame) -> tuple[np.ndarray, float, np.ndarray]:
    """Inverse document frequency of each of the 65,536 possible ids, the mean document length, and which ids several documents have."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n_docs, n_tokens = np.zeros(1 << 16, dtype=np.int64), 0, 0
        for batch in blocks(batches, "ids", SHARD_BYTES):
            docs = _tokens(batch)
            found += np.bincount(_postings(docs)[0], minlength=1 << 16)
            n_docs, n_tokens = n_docs + len(docs), n_tokens + sum(map(len, docs))
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([*used, -1, -2]), pa.array([*found[used], n_docs, n_tokens])], names=["id", "n"])

    sums = {r.id: r.n for r in tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    n_docs, n_tokens = sums.pop(-1, 0), sums.pop(-2, 0)
    held = np.zeros(1 << 16)
    held[list(sums)] = list(sums.values())
    return np.log1p((n_docs - held + 0.5) / (held + 0.5)), n_tokens / max(n_docs, 1), held > 1


def _bm25(weights: np.ndarray, n: np.ndarray, lengths: np.ndarray, mean_length: float) -> np.ndarray:
    return weights * n * (K1 + 1) / (n + K1 * (1 - B + B * lengths / mean_length))


def topics(docs: list[np.ndarray], weights: np.ndarray, mean_length: float, shared: np.ndarray) -> np.ndarray:
    """For each document the two rarest of its heaviest tokens that others have too; -1 where there are none."""
    token, doc, n = _postings(docs)
    kept = shared[token]
    token, doc, n = token[kept], doc[kept], n[kept]
    heavy = np.sort(_first_of_each(doc, _bm25(weights[token], n, np.array([len(d) for d in docs])[doc], mean_length), TOPIC_TOKENS)[0])
    token, doc = token[heavy], doc[heavy]
    rare, rank = _first_of_each(doc, weights[token], 2)
    out = np.full((len(docs), 2), -1)
    out[doc[rare], rank] = token[rare]
    return out


def _first_of_each(doc: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``count`` largest values of each document stand, and their ranks; of equal values the first counts as larger."""
    order = np.lexsort((-value, doc))
    held = np.bincount(doc)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(held) - held, held)
    return order[rank < count], rank[rank < count]


def sort_by_topic(tokens: DataFrame, weights: np.ndarray, mean_length: float, shared: np.ndarray) -> DataFrame:
    """``doc_id`` and ``ids`` in an order that brings related documents together; a topic of many documents spans several tasks.

    Documents are spread by a hash of their topic and not by ranges of it, for which Spark would find all topics twice.
    """
    sent = tokens.sparkSession.sparkContext.broadcast((weights, mean_length, shared))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "ids", SHARD_BYTES):
            found = topics(_tokens(batch), *sent.value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])], names=["doc_id", "ids", "topic", "second"])

    order = ["topic", "second", "doc_id"]
    found = tokens.select("doc_id", "ids").mapInArrow(add, "doc_id long, ids binary, topic long, second long")
    return found.hint("rebalance", "topic").sortWithinPartitions(*order).select("doc_id", "ids")


class ShardIndex:
    """A BM25 inverted index over one shard of documents."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        self.token, self.doc, n = _postings(docs)
        lengths = np.array([len(d) for d in docs])
        self.weight = _bm25(weights[self.token], n, lengths[self.doc], mean_length)
        self.starts = np.searchsorted(self.token, np.arange((1 << 16) + 1))
        order = np.argsort(self.doc, kind="stable")
        self.by_doc, self.doc_starts = order, np.searchsorted(self.doc[order], np.arange(len(docs) + 1))
        self.unused = np.ones(len(docs), dtype=bool)

    def neighbours(self, seed: int, count: int = 16) -> np.ndarray:
        """Unused documents most like ``seed``, best first."""
        own = self.by_doc[self.doc_starts[seed] : self.doc_starts[seed + 1]]
        own = own[np.argsort(-self.weight[own], kind="stable")[:QUERY_TOKENS]]
        spans = [slice(self.starts[t], self.starts[t + 1]) for t in self.token[own]]
        scores = np.bincount(np.concatenate([self.doc[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), len(self.unused))
        scores[~self.unused] = 0
        best = np.argpartition(-scores, min(count, len(scores) - 1))[:count]
        return best[np.argsort(-scores[best], kind="stable")][: np.count_nonzero(scores[best])]


def order_by_similarity(docs: list[np.ndarray], weights: np.ndarray, mean_length: float, room: int) -> Iterator[int]:
    """All documents of a shard in the order in which they fill windows; ``room`` is left in the open one."""
    index, following = ShardIndex(docs, weights, mean_length), 0
    while True:
        while following < len(docs) and not index.unused[following]:
            following += 1
        if following == len(docs):
            return
        seed, queue = following, []
        while seed is not None:
            index.unused[seed] = False
            yield seed
            room -= len(docs[seed])
            if room <= 0:  # its rest, if any, is the next window's start and seed
                room = WINDOW - (-room % WINDOW)
                queue = list(index.neighbours(seed))
            elif not queue:
                queue = list(index.neighbours(seed))
            queue = [d for d in queue if index.unused[d]]
            seed = queue.pop(0) if queue else None


class Packer:
    """Cuts a run of documents into full windows; pieces are (doc, start, length, sequence, offset)."""

    def __init__(self, first: int):
        self.sequence, self.filled = first, 0

    def place(self, length: int) -> Iterator[tuple[int, int, int, int]]:
        start = 0
        while start < length:
            size = min(length - start, WINDOW - self.filled)
            yield start, size, self.sequence, self.filled
            start, self.filled = start + size, self.filled + size
            if self.filled == WINDOW:
                self.sequence, self.filled = self.sequence + 1, 0


PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_tokens(tokens: DataFrame) -> DataFrame:
    """Pieces of all documents of a token table, placed in sequences of ``WINDOW`` ids.

    Every id lies in exactly one piece. Only the last sequence of each task's
    documents has room left. ``ids`` are unsigned 16-bit, little-endian.
    """
    weights, mean_length, shared = token_weights(tokens)
    sent = tokens.sparkSession.sparkContext.broadcast((weights, mean_length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, mean_length = sent.value
        packer = Packer(TaskContext.get().partitionId() << 40)
        for batch in blocks(batches, "ids", SHARD_BYTES):
            docs, ids, rows = _tokens(batch), batch.column("doc_id").to_pylist(), []
            for doc in order_by_similarity(docs, weights, mean_length, WINDOW - packer.filled):
                rows += [(ids[doc], start, size, len(docs[doc]), sequence, offset, docs[doc][start : start + size].tobytes())
                         for start, size, sequence, offset in packer.place(len(docs[doc]))]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64())
                                              for n, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)

    return sort_by_topic(tokens, weights, mean_length, shared).mapInArrow(pack, PIECES)


def pack_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``docs`` tokenized with the ranks of ``rank_file`` and packed; see ``pack_tokens``."""
    spark = docs.sparkSession
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    folder = scratch_path(spark, "tokens")
    tokenize(docs, ranks).write.parquet(folder)
    return pack_tokens(spark.read.parquet(folder))


@F.arrow_udf(LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """CRC-32 of ids as unsigned 32-bit numbers, lowest byte first."""
    return pa.array([zlib.crc32(np.frombuffer(x.as_py(), dtype="<u2").astype("<u4")) for x in ids], pa.int64())


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    found = pack_documents(read_table(spark, data_dir, "documents"))
    return found.withColumn("ids_crc32", ids_checksum("ids")).drop("ids")
