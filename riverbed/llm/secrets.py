"""Secret scanning: pattern rules plus a small character network that judges further candidates.

The rules always count. The network, a one-dimensional convolution in numpy,
sees every other token of twelve or more characters, with the text around it. It is
trained on a bounded number of findings that the rules label, its output is
calibrated on a held-out part, and its threshold is the highest one that keeps
the wanted recall there.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.components import written
from riverbed.llm.frames import fresh, hashed_sample
from riverbed.sources.tables import read_table

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}")
DIGIT = re.compile(r"[0-9]")
#: Words and numbers with marks between them: names, dates, paths. No piece mixes letters and digits as random tokens do.
HARMLESS = re.compile(r"[-_/+=]*(?:(?:[0-9]+|[A-Z]?[a-z]{1,15}|[A-Z]{1,15})(?:[-_/+=]+|$))+")
PLAIN = re.compile(r"(?<!\S)[^\s\"']{5,}")
KEYWORDS = ("pass", "secret", "token", "api")

#: Characters before, in and after a candidate that the network sees; it pools over positions.
BEFORE, INSIDE, AFTER = 24, 48, 8
#: Documents from which labelled findings are taken, and findings of either label used at most.
TRAINING_DOCS, TRAINING_ROWS = 4000, 1500
WANTED_RECALL = 0.95
MASK = "[secret]"


def rule_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) of the pattern rules, by start and then kind."""
    found = []
    low = text.lower()
    if any(w in low for w in KEYWORDS):
        found += [(m.start(), m.end(), "assign", m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access", m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), m.end(), "hex", m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def outside(matches: Iterator[re.Match[str]], known: list[tuple[int, int, str, int]]) -> Iterator[re.Match[str]]:
    """The matches that touch no known span. Both come by start, so one pass over them is enough."""
    k = 0
    for m in matches:
        while k < len(known) and known[k][1] <= m.start():
            k += 1
        if k == len(known) or known[k][0] >= m.end():
            yield m


def other_candidates(text: str, known: list[tuple[int, int, str, int]]) -> list[tuple[int, int]]:
    """Long tokens that no rule has found."""
    return [m.span() for m in outside(CANDIDATE.finditer(text), known)]


def may_be_secret(token: str) -> bool:
    """Whether a token holds a candidate for the network that is not known to be harmless."""
    return any(not HARMLESS.fullmatch(c) for c in CANDIDATE.findall(token))


#: Classes of characters: digits, letters a-f and g-z in either case, and single marks.
CLASSES = np.zeros(0x180, dtype=np.int64)
for _i, _set in enumerate(("0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", " \n\t", "=", ":", "\"'", "-_", "/+", ".", "@"), 1):
    CLASSES[[ord(c) for c in _set]] = _i
N_CLASSES = 15


def window(text: str, start: int, end: int) -> np.ndarray:
    """Classes of the characters around and in a candidate; 14 fills what lies outside of the text."""
    before, inside, after = text[max(0, start - BEFORE) : start], text[start : min(end, start + INSIDE)], text[end : end + AFTER]
    joined = before.rjust(BEFORE, "\x7f") + inside.ljust(INSIDE, "\x7f") + after.ljust(AFTER, "\x7f")
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
    return np.where(codes == 0x7F, 14, CLASSES[np.minimum(codes, 0x17F)])


@dataclass
class SecretNetwork:
    """One convolution over character classes, maxima for context and candidate, and a logistic output."""

    filters: np.ndarray  # (width, classes, filters)
    output: np.ndarray  # (2 * filters + 1,)
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 2.0  # above 1: finds nothing
    precision: float = float("nan")  # share of true secrets among the held-out findings that the threshold lets through

    @classmethod
    def fit(cls, windows: np.ndarray, labels: np.ndarray, rounds: int = 30, width: int = 4, filters: int = 12) -> SecretNetwork:
        """Train on three quarters; calibrate and choose the threshold on the rest."""
        rng = np.random.default_rng(7)
        net = cls(rng.normal(0, 0.3, (width, N_CLASSES, filters)), rng.normal(0, 0.1, 2 * filters + 1))
        if min(np.sum(labels == 0), np.sum(labels == 1)) < 8:
            return net
        held = np.arange(len(labels)) % 4 == 3
        x, y = windows[~held], labels[~held].astype(float)
        moments = [np.zeros_like(p) for p in (net.filters, net.filters, net.output, net.output)]
        step = 0
        for _ in range(rounds):
            for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                step += 1
                pooled, at = net._pool(x[part])
                error = (1 / (1 + np.exp(-(pooled @ net.output))) - y[part]) / len(part)
                back = error[:, None] * net.output[None, :-1] * (pooled[:, :-1] > 0)
                slope = np.zeros_like(net.filters)
                for k in range(width):
                    np.add.at(slope[k], (x[part][np.arange(len(part))[:, None], at + k], np.tile(np.arange(filters), 2)[None, :]), back)
                for i, (value, grad) in enumerate(((net.filters, slope), (net.output, pooled.T @ error))):
                    m, v = moments[2 * i], moments[2 * i + 1]
                    m += 0.1 * (grad - m)
                    v += 0.01 * (grad**2 - v)
                    value -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        net._calibrate(net.margin(windows[held]), labels[held])
        return net

    def _pool(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = windows.shape[1] - len(self.filters) + 1
        signal = sum(f[windows[:, k : k + length]] for k, f in enumerate(self.filters))
        split = BEFORE - len(self.filters) + 1
        at = np.concatenate([signal[:, :split].argmax(axis=1), signal[:, split:].argmax(axis=1) + split], axis=1)
        best = np.concatenate([signal[:, :split].max(axis=1), signal[:, split:].max(axis=1)], axis=1)
        return np.concatenate([np.maximum(best, 0), np.ones((len(best), 1))], axis=1), at

    def margin(self, windows: np.ndarray) -> np.ndarray:
        return self._pool(windows)[0] @ self.output

    def probability(self, windows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * self.margin(windows) + self.scale[1], -30, 30)))

    def _calibrate(self, margins: np.ndarray, labels: np.ndarray) -> None:
        """Fit a logistic curve to held-out margins, then take the highest threshold with the wanted recall.

        ``precision`` says what that recall costs.
        """
        a, b = 1.0, 0.0
        target = np.where(labels == 1, 1 - 1 / (2 + labels.sum()), 1 / (2 + (1 - labels).sum()))
        for _ in range(500):
            error = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30))) - target
            a, b = a - 0.05 * np.mean(error * margins), b - 0.05 * np.mean(error)
        self.scale = (float(a), float(b))
        p = 1 / (1 + np.exp(-np.clip(a * margins + b, -30, 30)))
        if labels.any():
            self.threshold = float(np.quantile(p[labels == 1], 1 - WANTED_RECALL, method="lower"))
            self.precision = float(np.mean(labels[p >= self.threshold]))


def _findings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows ``doc_id``, ``start``, ``label`` and ``window`` for whole texts.

    Every other secret after a key word is shown without it, so that the
    network learns the form of secrets too and not only the rules.
    """
    for frame in frames:
        rows = []
        for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
            known = rule_spans(text)
            for start, end, kind, secret in known:
                if kind == "assign" and secret % 2:
                    bare = text[max(0, start - BEFORE) : start]
                    rows.append((doc_id, secret, 1, window(bare + text[secret : end + AFTER], len(bare), len(bare) + end - secret)))
                elif kind != "hex":
                    rows.append((doc_id, secret, 1, window(text, secret, end)))
            for m in outside(PLAIN.finditer(text), known):
                if (DIGIT.search(m[0]) or CANDIDATE.search(m[0]) or m.start() % 50 == 0) and not may_be_secret(m[0]):
                    rows.append((doc_id, m.start(), 0, window(text, m.start(), m.end())))
        yield pd.DataFrame(rows, columns=["doc_id", "start", "label", "window"])


def labelled_findings(docs: DataFrame, max_docs: int = TRAINING_DOCS, max_rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Windows and labels: at most ``max_rows`` of either label from at most ``max_docs`` whole documents, both chosen by hash.

    Secrets that follow a key word or have an access key's form are labelled 1;
    plain numbers, addresses and long words are labelled 0. Tokens that no rule
    covers but that may be secrets have no label.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    likely = docs.where(F.col("text").rlike(r"(?i)(password|passwd|secret|token|api_?key)|AKIA|[0-9]{4}")).select("doc_id")
    chosen = written(likely.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs), "labelled")
    found = docs.join(F.broadcast(chosen), "doc_id", "left_semi").mapInPandas(_findings, "doc_id long, start long, label int, window array<int>")
    found = written(found.select(F.struct("doc_id", "start").alias("place"), "label", "window"), "findings")
    rows = [hashed_sample(found.where(F.col("label") == label), max_rows, "place").select("window").collect() for label in (0, 1)]
    windows = np.array([r[0] for part in rows for r in part], dtype=np.int64).reshape(-1, BEFORE + INSIDE + AFTER)
    order = np.random.default_rng(3).permutation(len(windows))
    return windows[order], np.repeat([0, 1], [len(part) for part in rows])[order]


def find_secrets(text: str | None, network: SecretNetwork) -> list[tuple[int, int, str, int]]:
    """Spans of the rules and of further candidates that the network accepts, by start and kind."""
    text = text or ""
    known = rule_spans(text)
    if others := other_candidates(text, known):
        sure = network.probability(np.array([window(text, a, b) for a, b in others])) >= network.threshold
        known = sorted(known + [(a, b, "learned", a) for (a, b), ok in zip(others, sure, strict=True) if ok],
                       key=lambda x: (x[0], KINDS.index(x[2])))
    return known


def mask(text: str | None, spans: list[tuple[int, int, str, int]]) -> str | None:
    """``text`` with the secret part of every span replaced; key words and quotes stay."""
    out, end = [], 0
    for _, stop, _, start in sorted(spans, key=lambda x: x[3]):
        if start >= end:
            out += [text[end:start], MASK]
        end = max(end, stop)
    return "".join(out) + text[end:] if spans else text


def scanner(network: SecretNetwork) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    @F.pandas_udf("spans array<struct<start int, end int, kind string>>, masked string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [find_secrets(t, network) for t in texts]
            yield pd.DataFrame({
                "spans": [[{"start": a, "end": b, "kind": kind} for a, b, kind, _ in spans] for spans in found],
                "masked": [mask(t, spans) if spans else None for t, spans in zip(texts, found, strict=True)],
            })
    return scan


def scan_secrets(docs: DataFrame, network: SecretNetwork | None = None) -> DataFrame:
    """``docs`` with struct column ``secrets``: ``spans`` and, where there are any, the ``masked`` text.

    Positions are code points. A null or empty text has no spans. Without a
    given network one is trained on ``docs``; with too few findings to learn
    from, only the rules count. Every row stays, repeated ones included.
    """
    network = network or SecretNetwork.fit(*labelled_findings(docs.select("doc_id", "text")))
    return docs.withColumn(fresh(docs, "secrets"), scanner(network)("text"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mask."""
    name = fresh(docs, "secrets")
    return scan_secrets(docs).withColumn("text", F.coalesce(F.col(name)["masked"], F.col("text"))).drop(name)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = scan_secrets(docs).select("doc_id", "secrets.spans")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
