"""Heuristic text quality rules, compiled from a threshold table into one Spark projection.

``measure`` adds nothing but built-in column expressions, so the rules run
inside the scan stage: no shuffle, no Python workers.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.frames import SPACE_CLASS, fresh, let, strip_space
from riverbed.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Frequent function words of the languages that the rules are meant for.
STOP_WORDS = (
    # English
    "the", "of", "and", "to", "in", "is", "was", "for", "on", "as", "with", "by", "that", "this", "are", "it",
    # German
    "der", "die", "das", "und", "den", "ein", "ist", "von", "des", "auf", "für", "mit",
    # French
    "le", "la", "les", "de", "un", "une", "et", "est", "pour", "que", "dans",
    # Spanish
    "el", "los", "las", "y", "en", "del", "por", "con", "no",
)


@dataclass(frozen=True)
class Rule:
    """``low * denominator <= numerator <= high * denominator``, over measures of one text."""

    name: str
    numerator: str
    denominator: str
    low: float = 0.0
    high: float = float("inf")


#: The threshold table. A text is kept if it meets every rule.
RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbol_share", "n_symbols", "n_words", high=0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", low=0.02),
    Rule("shout_share", "n_shouted", "n_words", high=0.4),
    Rule("exclamation_share", "n_exclaimed", "n_words", high=0.2),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", high=0.5),
    Rule("bullet_line_share", "n_bullet_lines", "n_lines", high=0.9),
    Rule("ellipsis_line_share", "n_ellipsis_lines", "n_lines", high=0.3),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _symbols(words: Column) -> Column:
    """How many symbols the words hold; only words that have one are taken apart."""
    found = F.array_join(F.filter(words, lambda w: w.rlike(f"[{SYMBOLS}]")), "")
    return let(found, lambda t: F.char_length(t) - F.char_length(F.translate(t, SYMBOLS, ""))).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that occurs at least twice.

    Windows are compared by 64-bit hash. Texts without a repeated window,
    which a set of hashes tells, need no more. Otherwise sorted hashes give
    the repeated ones, and each window is looked up among these; where they
    are many, windows are sorted with their positions instead.
    """
    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x == other, F.lit(False))

    def covered(starts: Column) -> Column:
        nexts = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2**31 - 1)))
        steps = F.zip_with(starts, nexts, lambda a, b: F.least(b - a, F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def sorted_starts(found: Column) -> Column:
        keyed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(keyed, lambda ordered: F.sort_array(F.transform(
            F.filter(ordered, lambda x, k: same(x["h"], F.get(ordered, k - 1)["h"]) | same(x["h"], F.get(ordered, k + 1)["h"])),
            lambda x: x["i"])))

    def looked_up(found: Column, repeated: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: F.array_contains(repeated, F.get(found, i)))

    def count(found: Column) -> Column:
        repeated = let(F.sort_array(found), lambda ordered: F.array_distinct(
            F.filter(ordered, lambda x, k: same(x, F.get(ordered, k + 1)))))
        starts = let(repeated, lambda some: F.when(F.size(some) <= 64, looked_up(found, some)).otherwise(sorted_starts(found)))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(let(starts, covered))

    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, count)).cast("long")


def measures(text: Column) -> Column:
    """A struct of all counts that the rules and the base checks use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = let(strip_space(text), lambda bare: F.when(bare != "", F.split(bare, SPACE_CLASS + "+")).otherwise(F.array().cast("array<string>")))
    lines = F.filter(F.split(text, "\n"), lambda line: strip_space(line) != "")

    def size(items: Column) -> Column:
        return F.size(items).cast("long")

    def counts(parts: Column) -> Column:
        w, ln = parts["words"], parts["lines"]
        return F.struct(
            size(w).alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _symbols(w).alias("n_symbols"),
            (size(ln) - size(F.array_distinct(ln))).alias("n_dup_lines"),
            _repeated_words(w).alias("n_repeat_words"),
            size(ln).alias("n_lines"),
            size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).alias("n_stop_words"),
            size(F.filter(w, lambda x: x.rlike("^[A-Z]{2}"))).alias("n_shouted"),
            size(F.filter(w, lambda x: x.endswith("!"))).alias("n_exclaimed"),
            size(F.filter(ln, lambda x: F.ltrim(x).rlike("^[-*•]"))).alias("n_bullet_lines"),
            size(F.filter(ln, lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))).alias("n_ellipsis_lines"),
        )

    return let(F.struct(words.alias("words"), lines.alias("lines")), counts)


def verdict(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measured counts meet every rule of the table."""
    def meets(rule: Rule) -> Column:
        top, bottom = counts[rule.numerator], counts[rule.denominator]
        low = top >= bottom * F.lit(rule.low)
        return low if rule.high == float("inf") else low & (top <= bottom * F.lit(rule.high))

    return reduce(lambda a, b: a & b, map(meets, rules))


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add struct column ``quality`` with every measure, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under 50 words and texts whose repeated
    three-word windows cover over half of the words. Null, empty and blank
    texts have no words and so fail. Every row of ``docs`` stays, repeated
    rows included; a column named ``quality`` gets a numbered neighbour
    (see ``quality_column``).
    """
    name = quality_column(docs)

    def judged(counts: Column) -> Column:
        failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * MAX_REPEATED_PERCENT)
        return F.struct(counts.alias("counts"), failed.alias("base_failed"), (~failed & verdict(counts, rules)).alias("kept"))

    return docs.withColumn(name, let(measures(F.col(text)), judged))


def quality_column(docs: DataFrame) -> str:
    """The name that ``apply_quality_rules`` gives its column."""
    return fresh(docs, "quality")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns."""
    name = quality_column(docs)
    return apply_quality_rules(docs).where(F.col(name)["kept"]).drop(name)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and verdict."""
    judged = apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.counts.*", "quality.base_failed", "quality.kept")
