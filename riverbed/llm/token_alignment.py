"""Which tokens of two tokenizers stand for the same stretches of text, counted over all documents.

Both tokenizers cut the bytes of a text. Where tokens of both end together, the
text falls into groups; an overlapping pair of tokens is a link. Most links join
two tokens of equal bytes, so an array gives the second id for each first id, and
the documents that hold such a link are counted in one number for each first id.
Only the other pairs, each once for a block of documents, are shuffled and summed.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riverbed.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from riverbed.llm.sums import sum_arrays
from riverbed.llm.textbytes import blocks
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table

#: Bytes of text whose pairs are counted together before the shuffle, and looked up together after it.
GROUP_BYTES = 16 << 20
#: Ids must fit in 16 bits, so that a pair is one 32-bit number: the first id, then the second.
ID_BITS = 16


@dataclass
class TokenizerPair:
    """A byte-level tokenizer, given by the ranks of its tokens, and a piece tokenizer, given by its model file's bytes."""

    ranks: dict[bytes, int]
    model: bytes

    @cached_property
    def first(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("first", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def second(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def first_bytes(self) -> list[bytes]:
        found = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            found[rank] = token
        return found

    @cached_property
    def second_bytes(self) -> list[bytes]:
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.vocab_size()))
        return [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    @cached_property
    def identity(self) -> np.ndarray:
        """For each first id the second id of the same bytes, or -1; a written piece goes before a byte's own piece."""
        ids = sorted(range(len(self.second_bytes)), key=lambda i: (self.second.is_byte(i), i), reverse=True)
        by_bytes = {self.second_bytes[i]: i for i in ids}
        return np.array([by_bytes.get(token, -1) if token else -1 for token in self.first_bytes])

    @cached_property
    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(t) for t in tokens]) for tokens in (self.first_bytes, self.second_bytes))

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Both ids of each text after a space; none for a text that is null, empty or not given back by both."""
        found = []
        for text, second in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            first = self.first.encode_ordinary(f" {text}") if text else []
            whole = f" {text}".encode()
            same = text and b"".join(map(self.first_bytes.__getitem__, first)) == b"".join(map(self.second_bytes.__getitem__, second)) == whole
            found.append((first, second) if same else ([], []))
        return found


@dataclass
class Alignment:
    """Groups and links of a run of documents; their tokens stand one after the other."""

    #: The document of each group, and of each link with its two tokens' places.
    group_doc: np.ndarray
    link_doc: np.ndarray
    link_first: np.ndarray
    link_second: np.ndarray
    #: The group of each token.
    first_group: np.ndarray
    second_group: np.ndarray


def align(first_lengths: np.ndarray, second_lengths: np.ndarray, doc_bytes: np.ndarray) -> Alignment:
    """Align tokens of the given byte lengths; both cover the same documents of ``doc_bytes`` bytes each.

    Between two neighbouring token ends, of either kind, lies one token of each kind. Each such stretch is a link.
    """
    ends = np.zeros(int(doc_bytes.sum()) + 1, dtype=np.uint8)
    ends[np.cumsum(first_lengths)] = 1
    ends[np.cumsum(second_lengths)] += 2
    at = np.flatnonzero(ends)
    first, second = ends[at] & 1, ends[at] >> 1
    both = first & second
    group = np.cumsum(both, dtype=np.int64) - both
    doc = np.searchsorted(np.cumsum(doc_bytes), at)
    return Alignment(doc[both == 1], doc, np.cumsum(first, dtype=np.int64) - first, np.cumsum(second, dtype=np.int64) - second,
                     group[first == 1], group[second == 1])


def _written_numbers() -> np.ndarray:
    """The digits of every id, one row each; unused places hold 0."""
    digits = np.arange(1 << ID_BITS)[:, None] // 10 ** np.arange(4, -1, -1)
    written = np.where(digits > 0, digits % 10 + ord("0"), 0).astype(np.uint8)
    written[0, -1] = ord("0")
    return written


WRITTEN = _written_numbers()


def group_digests(first: np.ndarray, second: np.ndarray, found: Alignment, doc_tokens: np.ndarray) -> list[str]:
    """SHA-256 of each document's groups, written like ``a1,a2|b1;a3|b2,b3``; empty for a document without tokens.

    ``doc_tokens`` is the number of tokens of both kinds in each document.
    """
    n_groups = len(found.group_doc)
    firsts, seconds = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (found.first_group, found.second_group))
    # A first token stands behind all second tokens of earlier groups, a second one behind all first ones of its own.
    place_first = np.arange(len(first)) + np.concatenate([[0], seconds])[found.first_group]
    place_second = np.arange(len(second)) + firsts[found.second_group]
    written = np.empty((len(first) + len(second), WRITTEN.shape[1] + 1), dtype=np.uint8)
    for place, ids, group, last in ((place_first, first, found.first_group, "|"), (place_second, second, found.second_group, ";")):
        written[place, :-1] = WRITTEN[ids]
        written[place, -1] = np.where(np.diff(group, append=n_groups) > 0, ord(last), ord(","))
    rows = np.split(written, np.cumsum(doc_tokens)[:-1])
    return [hashlib.sha256(r[r > 0][:-1].tobytes()).hexdigest() if len(r) else "" for r in rows]


LINKED = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, same binary, same_times binary, "
          "pairs binary, pair_times binary, block long")


def _per_document(values: np.ndarray, docs: np.ndarray, n_docs: int) -> tuple[list[bytes], list[bytes]]:
    """Each document's distinct values and how often it has each, as unsigned 32-bit numbers."""
    distinct, times = np.unique(docs << 32 | values, return_counts=True)
    cuts = np.searchsorted(distinct >> 32, np.arange(1, n_docs))
    return tuple([part.tobytes() for part in np.split(x.astype("<u4"), cuts)] for x in (distinct & 0xFFFFFFFF, times))


def link_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """The tokens, groups and links of every row of ``docs`` (doc_id, text), written to a shared folder.

    ``same`` holds the first ids of a document's links between tokens of equal
    bytes, ``pairs`` its other links; both are distinct, with the times each
    occurs beside them. Documents of one ``block`` were read together.
    """
    if max(len(tokenizers.first_bytes), len(tokenizers.second_bytes)) > 1 << ID_BITS:
        raise ValueError(f"ids must fit in {ID_BITS} bits")
    sent = docs.sparkSession.sparkContext.broadcast((tokenizers.ranks, tokenizers.model))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, seen = TokenizerPair(*sent.value), 0
        for batch in blocks(batches, "text"):
            encoded, n_docs = pair.encode(batch.column("text").to_pylist()), batch.num_rows
            counts = np.array([[len(a), len(b)] for a, b in encoded])
            first, second = (np.array([i for ids in encoded for i in ids[side]], dtype=np.int64) for side in (0, 1))
            lengths = pair.lengths[0][first]
            doc_bytes = np.bincount(np.repeat(np.arange(n_docs), counts[:, 0]), lengths, n_docs).astype(np.int64)
            found = align(lengths, pair.lengths[1][second], doc_bytes)
            a, b = first[found.link_first], second[found.link_second]
            same = pair.identity[a] == b
            columns = [counts[:, 0], counts[:, 1], np.bincount(found.group_doc, minlength=n_docs), group_digests(first, second, found, counts.sum(axis=1)),
                       *_per_document(a[same], found.link_doc[same], n_docs),
                       *_per_document(a[~same] << ID_BITS | b[~same], found.link_doc[~same], n_docs),
                       np.full(n_docs, TaskContext.get().partitionId() << 32 | seen // GROUP_BYTES)]
            seen += int(doc_bytes.sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=[c.split()[0] for c in LINKED.split(", ")])

    folder = scratch_path(docs.sparkSession, "token_links")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(link, LINKED).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of ``_per_document``, and how many each row has."""
    parts = [np.frombuffer(v.as_buffer(), dtype="<u4") for v in column]
    return np.concatenate([np.zeros(0, dtype="<u4"), *parts]).astype(np.int64), np.array([len(p) for p in parts], dtype=np.int64)


def count_same(linked: DataFrame, size: int) -> np.ndarray:
    """For each first id below ``size``, how many documents link it to the second id of its bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in blocks(batches, "same", GROUP_BYTES):
            total += np.bincount(_numbers(batch.column(0))[0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])

    found = sum_arrays(linked.select("same").mapInArrow(count, "total binary"), "i8")
    return np.zeros(size, dtype=np.int64) if found is None else found


def count_others(linked: DataFrame) -> DataFrame:
    """``block``, ``pair`` and ``docs``: how many documents of all blocks hold each pair of unequal bytes that the block has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "pairs", GROUP_BYTES):
            pairs, sizes = _numbers(batch.column("pairs"))
            block = np.repeat(np.asarray(batch.column("block")), sizes)
            order = np.lexsort((pairs, block))
            pairs, block = pairs[order], block[order]
            starts = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(block, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block[starts], pairs[starts], np.diff(starts, append=len(pairs)))],
                                             names=["block", "pair", "docs"])

    folder = scratch_path(linked.sparkSession, "token_pairs")
    linked.select("pairs", "block").mapInArrow(count, "block long, pair long, docs long").groupBy("block", "pair").agg(
        F.sum("docs").alias("docs")).write.parquet(folder)
    held = linked.sparkSession.read.parquet(folder)
    return held.select("block", "pair").join(held.groupBy("pair").agg(F.sum("docs").alias("docs")), "pair")


@dataclass
class PairCounts:
    """How many documents hold each pair of linked tokens."""

    identity: np.ndarray
    same: np.ndarray
    others: DataFrame

    @cached_property
    def best(self) -> np.ndarray:
        """For each first id the highest count of its pairs; one number for each token reaches the driver."""
        best = self.same.copy()
        for row in self.others.groupBy(F.shiftright("pair", ID_BITS).alias("a")).agg(F.max("docs").alias("docs")).collect():
            best[row.a] = max(best[row.a], row.docs)
        return best

    def table(self) -> DataFrame:
        """``a``, ``b`` and ``docs`` for every pair: what a token of one tokenizer is in the other."""
        spark = self.others.sparkSession
        used = np.flatnonzero(self.same)
        same = spark.createDataFrame([(int(a), int(self.identity[a]), int(self.same[a])) for a in used], "a int, b int, docs long")
        others = self.others.select("pair", "docs").distinct()
        return same.union(others.select(F.shiftright("pair", ID_BITS).cast("int"), F.col("pair").bitwiseAND((1 << ID_BITS) - 1).cast("int"), "docs"))


def count_pairs(linked: DataFrame, tokenizers: TokenizerPair) -> PairCounts:
    """Counts over all documents of ``link_tokens``."""
    folder = scratch_path(linked.sparkSession, "token_pair_counts")
    count_others(linked).write.parquet(folder)
    return PairCounts(tokenizers.identity, count_same(linked, len(tokenizers.first_bytes)), linked.sparkSession.read.parquet(folder))


SCORED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, n_best long, count_sum long"


def score_documents(linked: DataFrame, counts: PairCounts) -> DataFrame:
    """Every document's tokens, groups and links, with how common its links are.

    ``n_best`` counts links that no other pair of their first id exceeds, ``count_sum`` adds up all links' counts.
    """
    sent = linked.sparkSession.sparkContext.broadcast((counts.same, counts.best))

    def sums(column: pa.Array, times: pa.Array, count_of, first_of) -> np.ndarray:
        ids, sizes = _numbers(column)
        times, docs, best = _numbers(times)[0], count_of(ids), sent.value[1]
        held = np.stack([times, times * (docs == best[first_of(ids)]), times * docs])
        total = np.concatenate([np.zeros((3, 1), dtype=np.int64), np.cumsum(held, axis=1)], axis=1)
        return np.diff(total[:, np.concatenate([[0], np.cumsum(sizes)])], axis=1)

    def score(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        docs = docs.combine_chunks()
        keys, found = np.asarray(pairs.column("pair")), np.asarray(pairs.column("docs"))
        order = np.argsort(keys)
        keys, found = keys[order], found[order]
        same = sums(docs.column("same"), docs.column("same_times"), lambda a: sent.value[0][a], lambda a: a)
        other = sums(docs.column("pairs"), docs.column("pair_times"), lambda p: found[np.searchsorted(keys, p)], lambda p: p >> ID_BITS)
        out = docs.select([c.split()[0] for c in SCORED.split(", ")[:5]])
        for name, values in zip(["n_links", "n_best", "count_sum"], same + other, strict=True):
            out = out.append_column(name, pa.array(values))
        return out

    return linked.groupBy("block").cogroup(counts.others.groupBy("block")).applyInArrow(score, SCORED)


def read_tokenizers(rank_file: str | None = None, model_file: str | None = None) -> TokenizerPair:
    """The tokenizers of two files, by default those of the folder in ``TOKENIZER_DIR``."""
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return TokenizerPair(read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")), model.read())


def align_documents(docs: DataFrame, tokenizers: TokenizerPair | None = None) -> DataFrame:
    """Tokens, groups and links of every row of ``docs`` (doc_id, text); see ``score_documents``.

    Texts that are null, empty or not given back by both tokenizers have no
    tokens. Repeated rows count as documents of their own, also without an id.
    """
    tokenizers = tokenizers or read_tokenizers()
    linked = link_tokens(docs, tokenizers)
    return score_documents(linked, count_pairs(linked, tokenizers))


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    return align_documents(read_table(spark, data_dir, "documents"))
