"""Word counts over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Totals of one word are generated in chunks of this many, so that a word
# seen a billion times never materializes one giant array in one row.
TOTALS_CHUNK = 100_000


def words(lines: DataFrame, tokens: Column, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each non-null line."""
    return lines.filter(F.col("line").isNotNull()).select(*(keep or []), F.explode(tokens).alias("word"))


def word_counts(tokens: DataFrame, by: list[str] | None = None) -> DataFrame:
    return tokens.groupBy(*(by or []), "word").agg(F.count(F.lit(1)).alias("count"))


def running_word_totals(counts: DataFrame, chunk: int = TOTALS_CHUNK) -> DataFrame:
    """Rows (word, total) for totals 1..count of every word, as a bag.

    This is the final content of a per-occurrence running count: a word seen
    n times has emitted exactly the totals 1 to n. Large counts are cut into
    chunks first and the chunks are spread over tasks before expansion.
    """
    n = F.col("count")
    chunks = counts.select("word", "count", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("bigint"))).alias("c"))
    spread = chunks.repartition("word", "c") if chunk else chunks
    lo = F.col("c") * chunk + 1
    hi = F.least(n, (F.col("c") + 1) * chunk)
    return spread.select("word", F.explode(F.sequence(lo, hi)).alias("total"))
