"""Line removal against a plain reading, and the filter's insertions and deletions."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from riverbed.llm import line_dedup
from riverbed.llm.cuckoo import CuckooFilter
from riverbed.llm.line_dedup import LineIndex, drop_repeated_lines, line_dedup_report

LONG = "a line that is surely long enough"


def plain(docs):
    """doc_id -> kept lines, for unique ids."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    return {i: [x for x in (text or "").split("\n")
                if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i] for i, text in docs}


def test_report_matches_plain_python(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = plain(docs)
    rows = line_dedup_report(spark, sf0001).collect()
    assert len(rows) == len(docs)
    texts = dict(docs)
    for r in rows:
        lines = (texts[r.doc_id] or "").split("\n")
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(want[r.doc_id]))
        assert r.kept_sha256 == hashlib.sha256("\n".join(want[r.doc_id]).encode()).hexdigest()


def test_odd_rows(spark):
    docs = [(1, LONG + "\nx"), (2, f" {LONG.upper()}\t"), (3, f"{LONG}\n{LONG}\ny"), (4, None), (5, ""), (6, "é" * 19 + "\n" + "é" * 20)]
    frame = spark.createDataFrame([(*d, "z") for d in docs] + [(None, LONG, "z"), (3, docs[2][1], "z")], "doc_id long, text string, cleaned string")
    found = drop_repeated_lines(frame)
    assert found.columns == frame.columns
    texts = defaultdict(list)
    for r in found.collect():
        texts[r.doc_id].append(r.text)
    assert texts == {1: ["x"], 2: [""], 3: [docs[2][1]] * 2, 4: [None], 5: [""], 6: [docs[5][1]], None: [LONG]}
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def test_deleting_documents_gives_lines_back(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"{LONG}\n{i}") for i in range(4)], "doc_id long, text string")
    index = LineIndex(spark, str(tmp_path))
    index.insert(docs)

    def dropped():
        return {r.doc_id for r in index.clean(docs).where("cleaned.n_dropped > 0").collect()}

    assert dropped() == {0, 1, 2}
    index.delete(docs.where("doc_id = 3"))
    assert dropped() == {0, 1, 3}  # document 2 now holds the line that stays; 3 is no longer counted
    index.delete(docs.where("doc_id = 2"))
    assert dropped() == set()
    index.insert(docs.where("doc_id > 1"))
    assert dropped() == {0, 1, 2}


def test_an_index_grows_with_later_loads(spark, tmp_path, monkeypatch):
    def load(first, lines):
        text = "\n".join(f"{LONG} {k}" for k in range(lines))
        return spark.createDataFrame([(first + i, text) for i in range(3)], "doc_id long, text string")

    index = LineIndex(spark, str(tmp_path))
    index.insert(load(0, 5))
    for first, lines, keys_per_shard in ((10, 600, 200_000), (20, 2000, 200)):
        monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", keys_per_shard)
        docs = load(first, lines)
        index.insert(docs)
        assert {r.doc_id: r.cleaned.n_dropped for r in index.clean(docs).collect()} == {first: lines, first + 1: lines, first + 2: 0}
    assert index.shards == 11


def test_cuckoo_filter():
    rng = np.random.default_rng(1)
    keys, others = rng.integers(-2**63, 2**63 - 1, 20_000), rng.integers(-2**63, 2**63 - 1, 100_000)
    found = CuckooFilter.empty(len(keys))
    assert found.insert(keys)
    assert found.contains(keys).all()
    assert found.contains(others).mean() < 0.001
    found.delete(keys[:5000])
    back = CuckooFilter.from_bytes(found.to_bytes())
    assert back.contains(keys[5000:]).all() and back.contains(keys[:5000]).mean() < 0.01
    assert not CuckooFilter.empty(10).insert(keys)
