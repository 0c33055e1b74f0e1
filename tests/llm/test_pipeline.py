"""The whole corpus pipeline on a few documents, from raw texts to packed ids."""

from __future__ import annotations

import os

import numpy as np
import tokenizers

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    rng = np.random.default_rng(21)
    letters = list("abcdefghiklmnoprstuvw")
    words = ["".join(rng.choice(letters, rng.integers(3, 8))) for _ in range(2000)]

    def line():
        return " ".join(w for _ in range(6) for w in (rng.choice(["the", "of", "and", "to", "that", "with"]), *rng.choice(words, 2))) + "."

    texts = {i: [line() for _ in range(8)] for i in range(12)}
    shared, secret = line(), "Zk3" * 6  # a made-up credential
    for i in (5, 6, 7):
        texts[i].insert(2, shared)
    texts[8][3] += f" api_key={secret}"
    rows = {i: "\n".join(t) for i, t in texts.items()}
    rows |= {20: rows[3].replace(texts[3][7], texts[3][7][:-5]), 21: rows[4], 30: "too short", 31: None, 32: ""}
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame([(i, t, "x") for i, t in rows.items()], "doc_id long, text string, source string").write.parquet(path)

    ids = {}
    for p in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: (p.doc_id, p.start)):
        ids.setdefault(p.doc_id, []).extend(np.frombuffer(bytes(p.ids), dtype="<u2").tolist())
    decoder = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {i: decoder.decode(v[:-1], skip_special_tokens=False) for i, v in ids.items()}
    for i in (5, 6):
        texts[i].remove(shared)
    assert found == {i: "\n".join(t).replace(secret, "[secret]") for i, t in texts.items()}
