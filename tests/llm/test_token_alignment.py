"""Token alignment against a comparison of all byte ranges."""

import hashlib
from collections import Counter

import pytest

from riverbed.llm import token_alignment
from riverbed.llm.token_alignment import align_documents, count_pairs, link_tokens, read_tokenizers

TEXTS = [None, "", " ", "the token", "the token", "It's  naïve:\n\n 12345 <|endoftext|> <s> <0x41>", "東京 🙂 aaa aaaaaaa", "a▁b", "\0", "abcab " * 500]


@pytest.fixture(scope="module")
def tokenizers():
    return read_tokenizers()


def _ranges(ids, tokens):
    at, found = 0, []
    for i in ids:
        found.append((at, at + len(tokens[i]), i))
        at = found[-1][1]
    return found


def _expected(tokenizers):
    """Per text the ids, groups and links, and the number of texts that hold each pair."""
    rows, held = [], Counter()
    for text in TEXTS:
        first, second = tokenizers.first.encode_ordinary(f" {text}"), tokenizers.second.encode(text or "")
        joined = {b"".join(tokens[i] for i in ids) for ids, tokens in ((first, tokenizers.first_bytes), (second, tokenizers.second_bytes))}
        if not text or joined != {f" {text}".encode()}:
            first = second = []
        a, b = _ranges(first, tokenizers.first_bytes), _ranges(second, tokenizers.second_bytes)
        links = Counter((x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1])
        start, groups = 0, []
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(t[2]) for t in side if start < t[1] <= end) for side in (a, b)))
            start = end
        held.update(links.keys())
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    return rows, held


@pytest.mark.parametrize("group_bytes", [token_alignment.GROUP_BYTES, 30])
def test_alignment_matches_a_comparison_of_all_ranges(spark, tokenizers, monkeypatch, group_bytes):
    monkeypatch.setattr(token_alignment, "GROUP_BYTES", group_bytes)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int")
    rows, held = _expected(tokenizers)
    best = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256, r.n_best, r.count_sum) for r in align_documents(docs, tokenizers).collect()}
    assert got == {i: (n_a, n_b, groups, links.total(), digest, sum(n for p, n in links.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in links.items()))
                   for i, (n_a, n_b, groups, links, digest) in enumerate(rows)}
    pairs = count_pairs(link_tokens(docs, tokenizers), tokenizers).table().collect()
    assert len(pairs) == len(held) and {(r.a, r.b): r.docs for r in pairs} == dict(held)


def test_no_documents(spark, tokenizers):
    assert align_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizers).count() == 0
    assert [r.n_a for r in align_documents(spark.createDataFrame([(None, None)], "doc_id long, text string"), tokenizers).collect()] == [0]
