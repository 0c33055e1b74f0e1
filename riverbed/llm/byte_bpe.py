"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into pieces, and each block of documents lists its distinct
words once. A fold over the bytes of all these words at a time joins, in every
word, the neighbours whose joint bytes have the lowest rank, until none have a
rank. Very long words are folded one by one with a heap of ranks, so that their
time grows with their length and not with its square. Documents take their ids
from the words by position. Decoding joins the bytes of the ids with Spark's
own functions.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from riverbed.llm.textbytes import blocks
from riverbed.sources.tables import read_table

#: The pattern that the rank files are made for; pieces never join across its matches.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 4 << 20
#: Words of more bytes are folded with a heap.
LONG_WORD = 256
NO_RANK = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids, from a file of base64 and number pairs."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class MergeTable:
    """Which two neighbouring ids join into which id; the lowest joint id, which is its rank, goes first."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs = np.array([p for p, _ in pairs], dtype=np.int64)
        self.joint = np.array([r for _, r in pairs] or [NO_RANK], dtype=np.int64)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.int64)
        self.whole = {token: rank for token, rank in ranks.items() if len(token) > 1}

    def _joint(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.searchsorted(self.pairs, wanted)
        at[at == len(self.pairs)] = 0
        return np.where(self.pairs[at] == wanted, self.joint[at], NO_RANK) if len(self.pairs) else np.full(len(left), NO_RANK)

    def encode_long(self, word: bytes) -> np.ndarray:
        """Ids of one word. Joint tokens wait in a heap by rank and place; one whose bytes have changed since is passed over."""
        size = len(word)
        after, before = list(range(1, size + 1)), list(range(-1, size))
        rank = [self.whole.get(word[at : at + 2], NO_RANK) if at + 1 < size else NO_RANK for at in range(size)]
        waiting = [(r, at) for at, r in enumerate(rank) if r != NO_RANK]
        heapq.heapify(waiting)
        gone = bytearray(size)
        while waiting:
            lowest, at = heapq.heappop(waiting)
            if gone[at] or rank[at] != lowest:
                continue
            joined = after[at]
            gone[joined] = 1
            after[at] = after[joined]
            before[after[at]] = at
            for start in (before[at], at):
                if start >= 0:
                    follower = after[start]
                    rank[start] = self.whole.get(word[start : after[follower]], NO_RANK) if follower < size else NO_RANK
                    if rank[start] != NO_RANK:
                        heapq.heappush(waiting, (rank[start], start))
        return np.array([self.whole[word[at : after[at]]] if after[at] > at + 1 else self.bytes[word[at]]
                         for at in range(size) if not gone[at]], dtype=np.int64)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, joined, and the offset of each word's first one."""
        ids = self.bytes[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = [(np.array([i for i, w in enumerate(words) if w in self.whole], dtype=np.int64),
                 np.array([self.whole[w] for w in words if w in self.whole], dtype=np.int64))]
        for i, w in enumerate(words):
            if len(w) > LONG_WORD and w not in self.whole:
                found = self.encode_long(w)
                done.append((np.full(len(found), i), found))
        left = ~np.isin(word, np.concatenate([w for w, _ in done]))
        ids, word = ids[left], word[left]
        while len(ids):
            rank = np.full(len(ids), NO_RANK)
            rank[:-1] = np.where(word[1:] == word[:-1], self._joint(ids[:-1], ids[1:]), NO_RANK)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lengths = np.diff(first, append=len(ids))
            lowest = np.minimum.reduceat(rank, first)
            ended = np.repeat(lowest == NO_RANK, lengths)
            done.append((word[ended], ids[ended]))
            spots = np.flatnonzero((rank == np.repeat(lowest, lengths)) & ~ended)
            spots = spots[np.diff(word[spots], prepend=-1) != 0]  # the leftmost of each word
            ids[spots] = rank[spots]
            kept = ~ended
            kept[spots + 1] = False
            ids, word = ids[kept], word[kept]
        word, ids = np.concatenate([w for w, _ in done]), np.concatenate([i for _, i in done])
        ids = ids[np.argsort(word, kind="stable")]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(word, minlength=len(words)))])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; a null or empty text has no ids."""
    splitter, sent = regex.compile(pattern), docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(sent.value)
        for batch in blocks(batches, "text", BLOCK_BYTES):
            places: dict[str, int] = {}
            rows = [[places.setdefault(w, len(places)) for w in splitter.findall(text or "")] for text in batch.column("text").to_pylist()]
            ids, starts = table.encode([w.encode() for w in places])
            at = np.array([p for r in rows for p in r], dtype=np.int64)
            lengths = starts[at + 1] - starts[at]
            ends = np.concatenate([[0], np.cumsum(lengths)])
            joined = ids[np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], lengths)]
            offsets = ends[np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(joined, pa.int32()))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that the ids stand for."""
    pieces = [""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.hex()
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))


@F.arrow_udf(BinaryType())
def little_endian(ids: pa.Array) -> pa.Array:
    """Ids as unsigned 32-bit numbers, lowest byte first."""
    return pa.array([np.asarray(row.values, dtype="<u4").tobytes() for row in ids], pa.binary())


def tokenization_report(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """For every document its number of ids and digests of the ids and of the bytes decoded from them."""
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(little_endian("ids"), 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
