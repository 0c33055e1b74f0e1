"""Held-out accuracy, exact round trips and brute force for the corpus operators."""


import os

import numpy as np
import pytest
import regex
import tiktoken
import tokenizers

from riverbed.llm import language_id, nearest, packing
from riverbed.llm.byte_bpe import SPLIT_PATTERN, MergeTable, decode_ids, encode_documents, read_ranks
from riverbed.llm.language_id import LanguageModel, fit_language_model, identify_languages, language_report
from riverbed.llm.nearest import nearest_neighbours
from riverbed.llm.packing import WINDOW, pack_documents
from riverbed.llm.quality_classifier import quality_score_report
from riverbed.llm.secrets import (
    CANDIDATE,
    SecretNetwork,
    find_secrets,
    labelled_findings,
    mask_secrets,
    other_candidates,
    rule_spans,
    scan_secrets,
    window,
)
from riverbed.llm.similar_sets import keep_one_of_each_group, similar_groups

TEXTS = [None, "", " ", "a", "it's  one\n\n two <|endoftext|>", "naïve café 東京 🙂", "x" * 3000, "ab" * 700 + " 12345", "the same text", "the same text"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, extra string")


def test_bpe_matches_the_library_and_round_trips(spark, docs, tmp_path):

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = encode_documents(docs, ranks).withColumn("back", decode_ids("ids", ranks)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == encoder.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.back).decode() == (TEXTS[r.doc_id] or "")


def test_long_words_match_the_library():
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder, table = tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), MergeTable(ranks)
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list(letters), size)) for letters in ("ab", "etaoinshrdlu", "éè東京nst") for size in (2, 40, 257, 3000)]
    ids, starts = table.encode([w.encode() for w in words])
    for i, word in enumerate(words):
        assert ids[starts[i] : starts[i + 1]].tolist() == table.encode_long(word.encode()).tolist() == encoder.encode_ordinary(word)
    word = "".join(rng.choice(list("etaoinshrdlu"), 200_000))  # minutes, if the time grew with the square
    assert table.encode([word.encode()])[0].tolist() == encoder.encode_ordinary(word)


def test_packed_ids_are_those_of_the_tokenizer(docs):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {}
    for p in sorted(pack_documents(docs).collect(), key=lambda p: (p.doc_id, p.start)):
        found.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.ids), dtype="<u2").tolist())
    plain = [i for i, t in enumerate(TEXTS) if "<|" not in (t or "")]
    assert {i: found[i] for i in plain} == {i: [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 1] for i in plain}


def test_packing_keeps_every_id_once(docs):
    pieces = sorted(pack_documents(docs).collect(), key=lambda p: (p.doc_id, p.start))
    for i in range(len(TEXTS)):
        own = [p for p in pieces if p.doc_id == i]
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens and bytes(own[-1].ids)[-2:] == b"\1\0"
    by_place = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    for a, b in zip(by_place, by_place[1:]):
        assert b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0)
        assert b.offset + b.length <= WINDOW
    assert pack_documents(docs.limit(0)).count() == 0


def test_related_documents_far_apart_share_a_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 20_000)
    rng = np.random.default_rng(9)
    names = [f" {a}{b}" for a in ("Paris", "Berlin", "Madrid", "London", "Vienna", "Dublin", "Oslo", "Rome") for b in (" opera", " harbor", " museum", " stadium", " castle")]
    common = [" the", " and", " of", " in", " was", " for", " with", " that"]
    texts = ["".join([*rng.choice(common, 150), *[names[i % 40]] * 12]) for i in range(400)]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)).collect()
    groups = {}
    for p in pieces:
        groups.setdefault(p.sequence_id, set()).add(p.doc_id)
    together = [any(d != i and d % 40 == i % 40 for g in groups.values() if i in g for d in g) for i in range(400)]
    assert np.mean(together) > 0.9


def test_topic_of_each_document_is_found_once(spark, monkeypatch, tmp_path):
    find, log = packing.topics, str(tmp_path / "found")

    def noted(docs, *rest):
        with open(log, "a") as out:
            out.write("x" * len(docs))
        return find(docs, *rest)

    monkeypatch.setattr(packing, "topics", noted)
    texts = [f"the harbor of town {i % 9} and its ships" for i in range(60)]
    pieces = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {p.doc_id for p in pieces} == set(range(60))
    with open(log) as found:
        assert len(found.read()) == 60


def test_fast_pattern_cuts_texts_like_the_split_pattern():
    rng = np.random.default_rng(4)
    fast, plain = regex.compile(packing.FAST_SPLIT_PATTERN), regex.compile(SPLIT_PATTERN)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "é", "東", "7", "½", ".", "<", "'", "'s", "'re", "'ll", " ", "  ", "\n", "\t", "\u3000"], 30))
        assert fast.findall(text) == plain.findall(text)


def test_near_duplicates(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:390]), " ".join(words[:330]).upper(), " ".join(words[200:]), "a b", "A  b", "", None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, content int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(frame).collect()}
    assert found == {0: (396, 0), 1: (386, 0), 2: (326, 0), 3: (196, 3), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}
    assert sorted(r.doc_id for r in keep_one_of_each_group(frame).collect()) == [0, 3, 4, 6, 7]
    assert similar_groups(frame.limit(0)).count() == 0


def test_large_groups_of_near_copies(spark):
    rng = np.random.default_rng(2)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(60):  # near copies of one text, then texts that share only a passage
        own = list(base)
        own[rng.integers(120)] = f"x{i}"
        rows.append((i, " ".join(own)))
    rows += [(i, " ".join(base[:50] + [f"y{i}_{k}" for k in range(100)])) for i in range(60, 120)]
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 0 if i < 60 else i for i in range(120)}


def test_links_between_texts_far_from_the_centre_of_their_group(spark):
    rng = np.random.default_rng(5)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(base)]
    for i in range(40):  # edited copies: most resemble the original alone, some only each other
        own = list(base)
        for at in rng.choice(150, size=2 + i // 4, replace=False):
            own[at] = f"x{i}"
        texts.append(" ".join(own))
        if i % 3 == 0:
            own[int(rng.integers(150))] = "again"
            texts.append(" ".join(own))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(146)} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, y in enumerate(sets) if 100 * len(x & y) >= 75 * len(x | y)) for x in sets]
    assert len(set(group)) > 5 and len(set(group)) < len(texts) - 20
    found = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_nearest_neighbours_find_most_of_the_true_ones(spark):
    vectors = np.random.default_rng(4).standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).collect()
    hits = 0
    for q in range(0, 600, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == pytest.approx(distance[r.vec_id], abs=1e-12) for r in own)
        hits += len({r.vec_id for r in own} & set(np.argsort(distance)[1:11].tolist()))
    assert hits >= 0.9 * 120 and len(found) == 120


def test_neighbours_over_several_shards_and_blocks_of_queries(spark, monkeypatch):
    vectors = np.random.default_rng(5).standard_normal((300, 8)).round(1)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    asked = frame.where("vec_id % 10 = 0")
    monkeypatch.setattr(nearest, "SHARD_VECTORS", 70)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    found = nearest_neighbours(frame, asked).collect()
    assert len({(r.query_id, r["rank"]) for r in found}) == len({(r.query_id, r.vec_id) for r in found}) == len(found) == 300
    true = {(q, int(v)) for q in range(0, 300, 10) for v in np.argsort(((vectors - vectors[q]) ** 2).sum(axis=1) + 1e9 * (np.arange(300) == q), kind="stable")[:10]}
    assert len(true & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * 300
    assert nearest_neighbours(frame.limit(0), asked).count() == nearest_neighbours(frame, asked.limit(0)).count() == 0


def test_rule_spans_match_a_plain_search():
    # made-up credentials
    rng = np.random.default_rng(12)
    parts = ["password", "Token", "apikey", "api_key", '"', "'", " ", "=", ":", "AKIA", "AKIAAB12", "Q7Z9" * 4, "0af9" * 3, "0af9" * 5, "x.y-z", "é", "\n", "secret"]
    signs = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-")

    def run(text, at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    def assigned(text, at):
        word = next((w for w in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at : at + len(w)].lower() == w), None)
        if word is None:
            return None
        at += len(word)
        at += text[at : at + 1] in ("'", '"')
        at = run(text, at, " ")
        if text[at : at + 1] not in ("=", ":"):
            return None
        at = run(text, at + 1, " ")
        at += text[at : at + 1] in ("'", '"')
        end = run(text, at, signs)
        return (end, end - at >= 12) if end > at else None

    def plain(text):
        found = []
        for kind in ("assign", "access", "hex"):
            at = 0
            while at < len(text):
                if kind == "assign":
                    hit = assigned(text, at)
                elif kind == "access":
                    end = run(text, at + 4, "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
                    hit = (end, end - at >= 18) if text.startswith("AKIA", at) and end > at + 4 else None
                else:
                    end = run(text, at, "0123456789abcdef")
                    hit = (end, end - at >= 16) if end > at else None
                if hit and hit[1]:
                    found.append((at, hit[0], kind))
                at = hit[0] if hit else at + 1
        return sorted(found, key=lambda s: s[0])

    kinds = set()
    for _ in range(3000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        spans = rule_spans(text)
        assert [s[:3] for s in spans] == plain(text), text
        kinds |= {s[2] for s in spans}
        touched = [any(a < e and s < b for a, b, _, _ in spans) for s, e in (m.span() for m in CANDIDATE.finditer(text))]
        assert len(other_candidates(text, spans)) == touched.count(False)
    assert kinds == {"assign", "access", "hex"}


def test_secrets(spark):
    # made-up credentials
    key, token = "AKIA" + "Q7" * 8, "9f" * 20
    text = f'é aws {key} and TOKEN = "{token}" x password: short'
    frame = spark.createDataFrame([(1, text, "s"), (2, None, "s"), (3, "plain", "s")], "doc_id long, text string, secrets string")
    network = SecretNetwork.fit(np.zeros((0, 80), dtype=int), np.zeros(0))
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets_1.spans] for r in scan_secrets(frame, network).collect()}
    assert found == {1: [("access", key), ("assign", f'TOKEN = "{token}'), ("hex", token)], 2: [], 3: []}
    assert [r.text for r in mask_secrets(frame).orderBy("doc_id").collect()] == [
        text.replace(key, "[secret]").replace(token, "[secret]"), None, "plain"]


def test_network_learns_from_whole_texts(spark):
    # made-up credentials, far into long texts
    texts = ["plain words here " * 2000 + f"call 555-01{i:02} now, api_key={'Zk3' * 5}{i:02}" for i in range(20)]
    frame = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (99, None)], "doc_id long, text string")
    windows, labels = labelled_findings(frame)
    assert windows.shape == (len(labels), 80) and labels.sum() == 20 and len(labels) > 40
    assert sum(labelled_findings(frame, max_docs=5)[1]) == 5
    assert len(labelled_findings(frame.limit(0))[1]) == 0


def test_unlabelled_tokens_are_no_counterexamples(spark):
    # made-up credentials
    rng = np.random.default_rng(6)
    letters = list("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghjkmnpqrstuvwxyz23456789")
    keyed, bare = (["".join(rng.choice(letters, 22)) + "7" for _ in range(120)] for _ in range(2))
    notes = [f"notes-of-2024-05-{100 + i}" for i in range(120)]
    texts = [f"{'see ' * (i % 7)}{notes[i]} then {bare[i]} and {'so ' * (i % 4)}password={keyed[i]} end" for i in range(120)]
    windows, labels = labelled_findings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    shown = {(tuple(w), label) for w, label in zip(windows.tolist(), labels)}

    def at(i, token):
        start = texts[i].index(token)
        return tuple(window(texts[i], start, start + len(token)).tolist())

    assert all((at(i, notes[i]), 0) in shown and (at(i, bare[i]), 0) not in shown for i in range(120))
    assert labels.sum() == 120 and 0 < sum((at(i, keyed[i]), 1) in shown for i in range(120)) < 120
    network = SecretNetwork.fit(windows, labels)
    found = [{t[a:b] for a, b, kind, _ in find_secrets(t, network) if kind == "learned"} for t in texts]
    assert np.mean([token in f for token, f in zip(bare, found)]) > 0.8
    assert np.mean([note in f for note, f in zip(notes, found)]) < 0.2


def test_threshold_keeps_the_wanted_recall():
    margins, labels = np.array([-3.0] * 30 + [3.0] * 70 + [-3.0] * 900), np.repeat([1, 0], [100, 900])
    network = SecretNetwork.fit(np.zeros((0, 80), dtype=int), np.zeros(0))
    network._calibrate(margins, labels)
    accepted = 1 / (1 + np.exp(-(network.scale[0] * margins + network.scale[1]))) >= network.threshold
    assert accepted[labels == 1].mean() >= 0.95
    assert network.precision == labels[accepted].mean()


def test_held_out_accuracy(spark, sf001):
    langs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, sf001).join(langs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality_score_report(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.9


def test_a_rare_language_keeps_its_sequences_beside_a_large_one(spark):
    rng = np.random.default_rng(8)
    large = "".join(map(chr, rng.integers(0x4E00, 0x9F00, 1_050_000)))
    texts = [(i, (large[i * 50_000 : (i + 1) * 50_000]) * 2, "large") for i in range(21)] + [(99, "kivu manopa telu", "rare")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "telu kivu"), (2, large[:40]), (3, None)], "doc_id long, text string")
    found = {r.doc_id: r.language for r in identify_languages(asked, fit_language_model(frame)).collect()}
    assert found == {1: "rare", 2: "large", 3: "und"}


def test_a_model_in_tables_gives_the_same_languages(spark, sf0001, monkeypatch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    whole = {r.doc_id: r for r in language_report(spark, sf0001).collect()}
    monkeypatch.setattr(language_id, "TASK_VALUES", 8000)
    assert isinstance(fit_language_model(docs), language_id.StoredModel)
    stored = language_report(spark, sf0001).collect()
    assert len(stored) == docs.count()
    for r in stored:
        assert (r.lang_pred, r.rejected) == (whole[r.doc_id].lang_pred, whole[r.doc_id].rejected)
        assert r.score == pytest.approx(whole[r.doc_id].score, abs=1e-4)


def test_texts_without_letters_have_no_language(spark):
    import pandas as pd
    code = sum(ord(c) << 16 * k for k, c in enumerate(" aab"))
    model = LanguageModel.fit(pd.DataFrame({"lang": ["q"], "code": [code], "n": [3]}))
    frame = spark.createDataFrame([(1, None), (2, "12 !"), (3, "baa")], "doc_id long, text string")
    assert {r.doc_id: r.language for r in identify_languages(frame, model).collect()} == {1: "und", 2: "und", 3: "q"}
