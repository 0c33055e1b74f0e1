"""Jobs over ordered streams kept as tables: scores, keyed values, text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.text import split_spaces, split_words_lower
from riverbed.operators import ordered as od
from riverbed.operators import text as tx
from riverbed.sources.tables import read_table

WINDOW_SIZE = 2
GROUP_SIZE = 3
DELIMITER = 1
LINE_LIST_KEY = "reids_words"  # list key of the line list, spelled as the consumers read it


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores").filter(F.col("score").isNotNull())


def _score_windows(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    return od.count_windows(_scores(spark, data_dir), "class_name", "seq", "score", n, first_cols=["student"])


def count_window_reduce(spark: SparkSession, data_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """Per class, every n scores in arrival order: their sum and the first row's student."""
    return _score_windows(spark, data_dir, n).select("class_name", "window_no", "student", F.col("value_sum").alias("score_sum"))


def count_window_avg(spark: SparkSession, data_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """True mean of every n scores of a class."""
    return _score_windows(spark, data_dir, n).select(
        "class_name", "window_no", (F.col("value_sum") / F.lit(n)).cast("double").alias("avg_score")
    )


def count_window_trunc_avg(spark: SparkSession, data_dir: str, n: int = WINDOW_SIZE) -> DataFrame:
    """Mean of every n scores by integer division (toward zero), then as a double."""
    return _score_windows(spark, data_dir, n).select(
        "class_name", "window_no", F.expr(f"value_sum div {n}").cast("double").alias("avg_score")
    )


def _keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_values").filter(F.col("key").isNotNull() & F.col("value").isNotNull())


def keyed_avg_every_n(spark: SparkSession, data_dir: str, n: int = GROUP_SIZE) -> DataFrame:
    """Per key, the integer mean of every n values, state cleared after each group."""
    w = od.count_windows(_keyed(spark, data_dir), "key", "seq", "value", n)
    return w.select("key", F.col("window_no").alias("group_no"), F.expr(f"value_sum div {n}").cast("bigint").alias("avg_value"))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, the running total after every row."""
    return od.running_totals(_keyed(spark, data_dir), "key", "seq", "value").select("key", "seq", "total")


def delimiter_segments(spark: SparkSession, data_dir: str, delimiter: int = DELIMITER) -> DataFrame:
    """Segments of the whole value stream (keys ignored) closed by the delimiter."""
    rows = read_table(spark, data_dir, "keyed_values").filter(F.col("value").isNotNull())
    seg = od.delimiter_segments(rows, [], "seq", "value", delimiter)
    return seg.select("closing_seq", "size", "text")


def keyed_delimiter_segments(spark: SparkSession, data_dir: str, delimiter: int = DELIMITER) -> DataFrame:
    """Delimiter segments of each key's own stream."""
    seg = od.delimiter_segments(_keyed(spark, data_dir), ["key"], "seq", "value", delimiter)
    return seg.select("key", "closing_seq", "size", "text")


def filter_threshold(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    """Rows whose value is strictly greater than the job parameter ``limit``."""
    return read_table(spark, data_dir, "keyed_values").filter(F.col("value") > F.lit(limit).cast("bigint"))


def sequence_scan(spark: SparkSession, data_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Integers lo..hi, both included; hi defaults to the row count of keyed_values."""
    lo = 1 if lo is None else lo
    hi = read_table(spark, data_dir, "keyed_values").count() if hi is None else hi
    if hi < lo:
        return spark.range(0).select(F.col("id").alias("n"))
    # The end of a range is left out, and hi + 1 may not fit into 64 bits.
    return spark.range(lo, hi).union(spark.range(1).select(F.lit(hi).cast("long"))).select(F.col("id").alias("n"))


def distinct_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole score row per student (null students form one group)."""
    rows = read_table(spark, data_dir, "class_scores")
    cols = rows.columns
    return rows.groupBy("student").agg(F.min_by(F.struct(*cols), "seq").alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split on single spaces, case kept, counted over all lines."""
    return tx.word_counts(tx.words(_lines(spark, data_dir), split_spaces(F.col("line"))))


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bag of per-occurrence running totals of lower-case words over both streams."""
    counts = tx.word_counts(tx.words(_lines(spark, data_dir), split_words_lower(F.col("line"))))
    return tx.running_word_totals(counts)


def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word counts per hour of arrival over both streams."""
    lines = _lines(spark, data_dir)
    toks = tx.words(lines, split_words_lower(F.col("line")), keep=[F.window("received_at", "1 hour").start.alias("window_start")])
    return tx.word_counts(toks, ["window_start"]).select("window_start", "word", "count")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of text_lines and file_lines lines, duplicates and nulls kept."""
    a = _lines(spark, data_dir).select("line")
    b = read_table(spark, data_dir, "file_lines").select("line")
    return a.unionByName(b)


def line_list_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line pushed, in arrival order, onto one newest-first list."""
    rows = _lines(spark, data_dir).filter(F.col("line").isNotNull()).select(
        F.lit(LINE_LIST_KEY).alias("list_key"), "line_offset", F.col("line").alias("value")
    )
    return od.list_positions(rows, ["list_key"], "line_offset").select("list_key", "position", "value")


# DuckDB SQL stating what the jobs above return, over views named like the tables.
def _count_window_sql(select: str) -> str:
    return """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY class_name ORDER BY seq) AS rn
           FROM class_scores WHERE score IS NOT NULL),
w AS (SELECT class_name, (rn - 1) // 2 + 1 AS window_no, count(*) AS c, sum(score) AS s,
             first(student ORDER BY seq) AS student
      FROM s GROUP BY class_name, (rn - 1) // 2 + 1)
SELECT """ + select + " FROM w WHERE c = 2"


COUNT_WINDOW_REDUCE_SQL = _count_window_sql(
    "class_name, CAST(window_no AS BIGINT) AS window_no, student, CAST(s AS BIGINT) AS score_sum")
COUNT_WINDOW_AVG_SQL = _count_window_sql(
    "class_name, CAST(window_no AS BIGINT) AS window_no, CAST(s AS DOUBLE) / 2 AS avg_score")
COUNT_WINDOW_TRUNC_AVG_SQL = _count_window_sql(
    "class_name, CAST(window_no AS BIGINT) AS window_no, "
    "CAST(CASE WHEN s >= 0 THEN s // 2 ELSE -((-s) // 2) END AS DOUBLE) AS avg_score")

KEYED_AVG_EVERY_N_SQL = """
WITH s AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
           FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL),
w AS (SELECT key, (rn - 1) // 3 + 1 AS group_no, count(*) AS c, sum(value) AS s FROM s GROUP BY 1, 2)
SELECT key, CAST(group_no AS BIGINT) AS group_no,
       CAST(CASE WHEN s >= 0 THEN s // 3 ELSE -((-s) // 3) END AS BIGINT) AS avg_value
FROM w WHERE c = 3
"""

RUNNING_SUM_SQL = """
SELECT key, seq, CAST(sum(value) OVER (PARTITION BY key ORDER BY seq
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL
"""


def _segments_sql(keyed: bool) -> str:
    part = "PARTITION BY key " if keyed else ""
    key = "key, " if keyed else ""
    where = "key IS NOT NULL AND value IS NOT NULL" if keyed else "value IS NOT NULL"
    return f"""
WITH v AS (SELECT key, seq, value, CASE WHEN value = 1 THEN 1 ELSE 0 END AS d FROM keyed_values WHERE {where}),
c AS (SELECT *, sum(d) OVER ({part}ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - d AS seg FROM v)
SELECT {key}max(CASE WHEN d = 1 THEN seq END) AS closing_seq, CAST(sum(1 - d) AS INTEGER) AS size,
       string_agg(CASE WHEN d = 0 THEN CAST(value AS VARCHAR) || ' ' END, '' ORDER BY seq) AS text
FROM c GROUP BY {key}seg
HAVING max(CASE WHEN d = 1 THEN seq END) IS NOT NULL AND sum(1 - d) > 0
"""


DELIMITER_SEGMENTS_SQL = _segments_sql(False)
KEYED_DELIMITER_SEGMENTS_SQL = _segments_sql(True)

FILTER_THRESHOLD_SQL = "SELECT seq, key, value FROM keyed_values WHERE value > 0"

SEQUENCE_SCAN_SQL = "SELECT range AS n FROM range(1, (SELECT count(*) FROM keyed_values) + 1)"

DISTINCT_BY_KEY_SQL = """
SELECT seq, class_name, student, score FROM (
  SELECT *, row_number() OVER (PARTITION BY student ORDER BY seq) AS rn FROM class_scores) WHERE rn = 1
"""

_SPACE_TOKENS = """
SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END) AS word
FROM text_lines WHERE line IS NOT NULL
"""

_WORD_TOKENS = """
SELECT received_at, unnest(CASE WHEN line = '' THEN ['']
           WHEN regexp_replace(lower(line), '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
           ELSE regexp_split_to_array(regexp_replace(lower(line), '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END) AS word
FROM text_lines WHERE line IS NOT NULL
"""

BATCH_WORD_COUNT_SQL = "SELECT word, count(*) AS count FROM (" + _SPACE_TOKENS + ") GROUP BY word"

STREAMING_WORD_COUNT_SQL = """
SELECT word, unnest(range(1, n + 1)) AS total FROM (SELECT word, count(*) AS n FROM (""" + _WORD_TOKENS + """) GROUP BY word)
"""

WINDOWED_WORD_COUNT_SQL = """
SELECT to_timestamp(h * 3600) AS window_start, word, count(*) AS count FROM (
  SELECT CAST(floor(epoch_us(received_at) / 3600000000) AS BIGINT) AS h, word FROM (""" + _WORD_TOKENS + """))
GROUP BY h, word
"""

UNION_ALL_SQL = "SELECT line FROM text_lines UNION ALL SELECT line FROM file_lines"

LINE_LIST_SINK_SQL = """
SELECT 'reids_words' AS list_key, row_number() OVER (ORDER BY line_offset DESC) - 1 AS position, line AS value
FROM text_lines WHERE line IS NOT NULL
"""
