"""Near-duplicate documents by a Jaccard join with partition signatures.

A document is the set of its five-word shingles. The space of shingle hashes
is cut into partitions, as many as suit a band of set sizes. Two sets of
Jaccard similarity 3/4 differ in at most a third of either set's size, so of
more non-empty partitions than that, some hold the same shingles in both. Each
partition's content is a signature, and only documents that share one are
compared. As the number of shared signatures has a known lower bound, every
document can leave out that many less one, by any order that is the same for
all: first by hash, and later the most common ones.

A text that many documents share makes common signatures. The documents that
cannot leave one out are compared with the most central of them, which links
most copies of one original at once. For the others only what sets them apart
from that centre counts. Let D(x) be the shingles in which x differs from it.
Similar x and y differ in at most t = (|x| + |y|) / 7 shingles, and these are
the ones that D(x) and D(y) do not share. If x or y is not similar to the
centre, D(x) and D(y) therefore have some in common, the rarest of which has at
most (t + |D(x)| - |D(y)|) / 2 rarer ones before it in D(x), and likewise in D(y).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.llm.components import connected_components, written
from riverbed.llm.frames import fresh
from riverbed.llm.textbytes import BASE, LOWER, blocks, mix, span_hashes, text_bytes, word_spans
from riverbed.operators.joins import broadcast_if_small
from riverbed.sources.tables import read_table

SHINGLE_WORDS = 5
#: Sizes of one band differ by less than this factor.
BAND = 4
#: Signatures sent besides the fewest possible, as a share of the set's size, so that common ones can be left out.
SPARE_SHARE = 0.2
#: A signature of more documents is common.
COMMON = 10
#: Bytes of shingle hashes compared at once.
DIFFERENCE_BYTES = 1 << 20


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted, and the offset of each text's first one."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    counts = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(counts) - counts
    found, owner = [], []
    for size in range(1, SHINGLE_WORDS + 1):  # texts with fewer words have one shingle of all
        at = first[counts == size] if size < SHINGLE_WORDS else np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else first[:0]
        joined = np.full(len(at), size, dtype=np.uint64)
        for k in range(size):
            joined = joined * np.uint64(BASE) + words[at + k]
        found.append(mix(joined))
        owner.append(rows[at])
    hashes, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, dtype=values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[starts[1:]] - total[starts[:-1]]


def signatures(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets, the row of each, and for every row how many signatures it could spare.

    Two similar sets share at least one signature more than either could spare.
    """
    sizes = np.diff(starts)
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(BAND) + 1e-9).astype(np.int64)
    out, rows, spare = [hashes[:0]], [starts[:0]], (SPARE_SHARE * sizes).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    for step in (0, 1):  # a set near a band's end may have partners in the next one
        picked = (np.ones(len(sizes), dtype=bool) if step == 0 else 4 * sizes >= 3 * BAND ** (band + 1))[row]
        if not picked.any():
            continue
        at, values = row[picked], hashes[picked]
        level = (band + step)[at]
        parts = np.where(level < 3, 1 << 31, BAND ** (level + 1) * 4 // 5).astype(np.uint64)  # small sets: one shingle in each
        part = (mix(values) >> np.uint64(32)) * parts >> np.uint64(32)
        order = np.argsort(at.astype(np.uint64) << np.uint64(32) | part)
        at, values, part, level = at[order], values[order], part[order], level[order]
        new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (part[1:] != part[:-1])]))
        found = mix(np.add.reduceat(values, new) + mix(part[new] << np.uint64(8) | level[new].astype(np.uint64)))
        at = at[new]
        order = np.lexsort((found, at))
        found, at = found[order], at[order]
        counts = np.bincount(at, minlength=len(sizes))
        needed = sizes // 3 + 1
        spare = np.where(counts > 0, np.clip(counts - needed, 0, spare), spare)
        kept = np.arange(len(at)) - (np.cumsum(counts) - counts)[at] < (needed + spare)[at]
        out.append(found[kept])
        rows.append(at[kept])
    return np.concatenate(out), np.concatenate(rows), spare


def set_table(docs: DataFrame) -> DataFrame:
    """``doc_id``, number of shingles ``n_shingles`` and a hash ``content`` of the whole set, 0 for an empty one."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            hashes, starts = shingles(batch.column("text"))
            content = _sums(mix(hashes + np.uint64(1)), starts)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(content.view(np.int64))],
                                             names=["doc_id", "n_shingles", "content"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, "doc_id long, n_shingles long, content long")


def signature_table(docs: DataFrame) -> DataFrame:
    """``signature``, the set's ``content`` hash and its ``spare`` signatures; copies give equal rows."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            hashes, starts = shingles(batch.column("text"))
            content = _sums(mix(hashes + np.uint64(1)), starts).view(np.int64)
            once = np.unique(content, return_index=True)[1]
            found, rows, spare = signatures(hashes, starts)
            kept = np.isin(rows, once)
            yield pa.RecordBatch.from_arrays([
                pa.array(found[kept].view(np.int64)), pa.array(content[rows[kept]]), pa.array(spare[rows[kept]], pa.int32())],
                names=["signature", "content", "spare"])

    return docs.select("text").mapInArrow(sign, "signature long, content long, spare int")


def shared_signatures(signed: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets with ``n`` rare signatures in common, and a row for each common ``signature`` of a set (``b`` null).

    Both have the number that the set could ``spare``. Signatures arrive in
    order, so a task holds one batch and the start of one group.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups(table: np.ndarray, going_on: int | None) -> pa.RecordBatch:
            sign, content, free = table
            ends = np.concatenate([np.flatnonzero(sign[1:] != sign[:-1]) + 1, [len(sign)]])
            size = np.diff(ends, prepend=0)
            wide = np.repeat(size, size) > COMMON
            if going_on is not None:
                wide |= sign == going_on
            pairs = [np.zeros((3, 0), dtype=np.int64)]
            for k in range(1, min(COMMON, len(sign))):
                same = (sign[k:] == sign[:-k]) & ~wide[k:]
                pairs.append(np.stack([content[:-k], content[k:], np.maximum(free[:-k], free[k:])])[:, same])
            pairs = np.concatenate(pairs, axis=1)
            pairs = pairs[:, np.lexsort(pairs[:2])]
            new = np.flatnonzero(np.concatenate([[True], (pairs[:2, 1:] != pairs[:2, :-1]).any(axis=0)])[: pairs.shape[1]])
            n = np.diff(new, append=pairs.shape[1])
            single = int(wide.sum())
            return pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([pairs[0, new], content[wide]])),
                pa.array(np.concatenate([pairs[1, new], np.zeros(single, dtype=np.int64)]), mask=np.repeat([False, True], [len(new), single])),
                pa.array(np.concatenate([n, np.ones(single, dtype=np.int64)])),
                pa.array(np.concatenate([np.zeros(len(new), dtype=np.int64), sign[wide]])),
                pa.array(np.concatenate([pairs[2, new], free[wide]]))], names=["a", "b", "n", "signature", "spare"])

        rest, going_on = np.zeros((3, 0), dtype=np.int64), None
        for batch in batches:
            table = np.concatenate([rest, np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])], axis=1)
            new = np.ones(table.shape[1], dtype=bool)
            new[1:] = (table[:2, 1:] != table[:2, :-1]).any(axis=0)
            table = table[:, new]
            cut = int(np.flatnonzero(table[0] == table[0, -1])[0]) if table.shape[1] else 0
            if table.shape[1] - cut > 100 * COMMON:  # surely a common signature: its rows need not wait for the others
                cut = table.shape[1]
            if cut:
                yield groups(table[:, :cut], going_on)
                going_on = table[0, cut - 1] if cut == table.shape[1] else None if table[0, cut] != going_on else going_on
            rest = table[:, cut:]
        if rest.shape[1]:
            yield groups(rest, going_on)

    ordered = signed.repartition("signature").sortWithinPartitions("signature", "content")
    return ordered.mapInArrow(compare, "a long, b long, n long, signature long, spare long")


def shingle_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its sorted shingle hashes, as 64-bit numbers, in ``hashes``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            hashes, starts = shingles(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(
                [hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])], pa.binary())], names=["doc_id", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, hashes binary")


def similar(pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingles ``hashes_a`` and ``hashes_b`` have a similarity of 3/4 or more."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "hashes_a"):
            linked = []
            for left, right in zip(batch.column("hashes_a"), batch.column("hashes_b"), strict=True):
                both = np.sort(np.frombuffer(left.as_py() + right.as_py(), dtype=np.uint64), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                linked.append(100 * common >= 75 * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(check, "a long, b long")


def _with_shingles(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct pairs ``a``, ``b`` of document ids with their shingles. Only shingles of texts that stand in a pair are moved."""
    pairs = written(pairs.distinct(), "pairs")
    ids = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = written(shingle_table(docs.join(ids, "doc_id", "left_semi")).groupBy("doc_id").agg(F.min("hashes").alias("hashes")), "shingles")
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("hashes_a")), "a")
    return joined.join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("hashes_b")), "b")


def differences(pairs: DataFrame) -> DataFrame:
    """A row for each ``shingle`` that only one of ``a`` and ``b`` has, with the set size of ``a`` and the number ``differ`` of such rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "hashes_a", DIFFERENCE_BYTES):
            sets = [[np.frombuffer(v.as_py(), dtype=np.int64) for v in batch.column(c)] for c in ("hashes_a", "hashes_b")]
            found = [np.setxor1d(x, y, assume_unique=True) for x, y in zip(*sets, strict=True)]
            differ = np.array([len(f) for f in found])
            row = np.repeat(np.arange(len(found)), differ)
            yield pa.RecordBatch.from_arrays([
                batch.column("a").take(pa.array(row)), batch.column("b").take(pa.array(row)), pa.array(np.concatenate(found)),
                pa.array(np.array([len(x) for x in sets[0]])[row]), pa.array(differ[row])], names=["a", "b", "shingle", "size", "differ"])

    return pairs.select("a", "b", "hashes_a", "hashes_b").mapInArrow(compare, "a long, b long, shingle long, size long, differ long")


def _candidates(docs: DataFrame, first: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a``, ``b`` of documents that may be similar, and the common signatures that each ``node`` cannot leave out.

    ``own`` is the share of its signatures that few others have. Similar
    documents stand in a pair or share one of these common signatures.
    """
    found = written(shared_signatures(signature_table(docs)), "candidates")
    common = found.where("b is null").select("signature", "a", "spare").distinct()
    held = common.groupBy("a").agg(F.count("*").alias("n_common"))
    pairs = found.where("b is not null").groupBy("a", "b").agg(F.sum("n").alias("n"), F.max("spare").alias("spare"))
    pairs = pairs.join(held, "a", "left").join(held.select(F.col("a").alias("b"), F.col("n_common").alias("n_other")), "b", "left")
    pairs = pairs.where(F.col("n") + F.coalesce(F.least(F.coalesce("n_common", F.lit(0)), F.coalesce("n_other", F.lit(0))), F.lit(0)) > F.col("spare"))
    pairs = pairs.join(first.select(F.col("content").alias("a"), F.col("first").alias("first_a")), "a").join(
        first.select(F.col("content").alias("b"), F.col("first").alias("first_b")), "b").select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))
    often = Window.partitionBy("a").orderBy(F.desc("n"), "signature")
    common = common.join(common.groupBy("signature").agg(F.count("*").alias("n")), "signature")
    common = common.withColumn("place", F.row_number().over(often)).where("place > spare").join(held, "a")
    common = common.join(first.select(F.col("content").alias("a"), F.col("first").alias("node")), "a")
    return pairs, written(common.select("signature", "node", (-F.col("n_common") / (F.col("spare") + 1)).alias("own")), "common")


def _undecided(common: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``common`` whose signature is held by several classes, with the ``component`` of each node."""
    known = common.drop("component").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = known.groupBy("signature").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return written(known.join(several.select("signature"), "signature"), "undecided")


def _alike_beside_hub(near: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that may be similar, of rows ``node``, ``hub``, ``component`` with the same hub and different components."""
    apart = written(differences(_with_shingles(near.select(F.col("node").alias("a"), F.col("hub").alias("b")), docs)), "differences")
    often = apart.groupBy("b", "shingle").agg(F.count("*").alias("n")).where("n > 1")
    # Shingles that no other document has come first, and need no rows of their own.
    shared = apart.join(often, ["b", "shingle"])
    rarest = Window.partitionBy("a", "b").orderBy("n", "shingle")
    alone = F.col("differ") - F.count("*").over(Window.partitionBy("a", "b"))
    placed = shared.withColumn("before", alone + F.row_number().over(rarest) - 1).where("before <= size / 3")
    placed = written(placed.join(near.select(F.col("node").alias("a"), F.col("hub").alias("b"), "component").distinct(), ["a", "b"]), "placed")
    other = placed.select("b", "shingle", *[F.col(c).alias(f"{c}_2") for c in ("a", "size", "differ", "before", "component")])
    return placed.join(other, ["b", "shingle"]).where("""
        a < a_2 and component <> component_2 and 4 * size >= 3 * size_2 and 4 * size_2 >= 3 * size
        and 2 * before <= (size + size_2) / 7 + differ - differ_2 and 2 * before_2 <= (size + size_2) / 7 + differ_2 - differ
    """).select("a", F.col("a_2").alias("b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest document id that chains of similar pairs
    lead to. Texts without words, and rows without an id, are in no group but
    their own. Rows that repeat an id should repeat its text.
    """
    sets = written(set_table(docs), "sets")
    first = sets.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    pairs, common = _candidates(docs, first)
    links = written(similar(_with_shingles(pairs, docs)), "links")
    labels = connected_components(links)
    open_ = _undecided(common, labels)
    if not open_.isEmpty():
        hubs = open_.groupBy("signature").agg(F.min(F.struct("own", "node", "component")).alias("hub"))
        near = written(open_.join(hubs, "signature").select("signature", "node", "component", F.col("hub.node").alias("hub"), F.col("hub.component").alias("other")), "near")
        pairs = near.where("component <> other").select(F.col("node").alias("a"), F.col("hub").alias("b"))
        links = written(links.union(similar(_with_shingles(pairs, docs))), "links")
        labels = connected_components(links)
        near = _undecided(near, labels).where("node <> hub").select("node", "hub", "component").distinct()
        links = links.union(similar(_with_shingles(_alike_beside_hub(near, docs), docs)))
        labels = connected_components(links)
    labels = first.join(labels.withColumnRenamed("node", "first"), "first", "left").select("content", F.coalesce("component", "first").alias("component_id"))
    joined = sets.join(labels, "content", "left")
    grouped = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", grouped.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group of similar ones, with their own columns."""
    name = fresh(docs, "kept_id")
    kept = similar_groups(docs).where("doc_id = component_id or doc_id is null").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept[name]), "left_semi")


def similar_documents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near-duplicates."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
