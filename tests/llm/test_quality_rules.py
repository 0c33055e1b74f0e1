"""Quality rules against a plain reading of their counts."""

import re
from collections import Counter

import pytest

from riverbed.llm.quality_rules import apply_quality_rules, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the river runs past the mill and on to the sea where ships of every land wait for wind "


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


TEXTS = [
    None, "", " \n\t ", "one", "a b c", "a b c a b c", "x x x x x", "a\nb\na\n\n \n a\n", "café au lait # $ <b>|",
    " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i % 90}" for i in range(300)), "a b c d " * 5000,
    " ".join(f"w{i} x{i}" for i in range(60)) + " " + " ".join(f"w{i} x{i}" for i in range(5)),
]


def test_counts_match_plain_python(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = apply_quality_rules(docs).select("doc_id", "quality.counts.*", "quality.*").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        want = counts(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


@pytest.mark.parametrize("text, kept", [
    (" ".join(f"{w}{i}" if len(w) > 3 else w for i, w in enumerate((PROSE * 6).split())), True),
    (" ".join(f"{w.upper()}{i}!!" for i, w in enumerate((PROSE * 6).split())), False),
    (" ".join(f"{w}{i} |" for i, w in enumerate((PROSE * 6).split())), False),
    (" ".join(f"{w}{i}" for i, w in enumerate((PROSE * 6).split())), False),
])
def test_rules_keep_prose_and_drop_junk(spark, text, kept):
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x")], "doc_id long, text string, quality string")
    found = keep_good_documents(docs)
    assert found.columns == docs.columns
    assert found.count() == (2 if kept else 0)


def test_no_python_and_no_shuffle(spark):
    plan = apply_quality_rules(spark.createDataFrame([], "doc_id long, text string"))._jdf.queryExecution().toString()
    assert "Exchange" not in plan and "Python" not in plan
