"""Salted row keys for the wide-column cell table.

The raw key is the values of the configured key columns joined by ``|``;
a null or absent column contributes an empty piece and keeps its separator.
The salted key is the first eight lower-case hex digits of the MD5 of the
raw key, then ``_``, then the raw key, which spreads consecutive ids over
the key space of a range-partitioned store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import split_commas

# Java's String.trim removes every character up to U+0020.
_OUTER_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+$"


def key_columns(spec: Column) -> Column:
    """Key column names from a comma-separated spec trimmed as a whole only."""
    return split_commas(F.regexp_replace(spec, _OUTER_CONTROL, ""))


def raw_key(row_image: Column, spec: Column) -> Column:
    return F.array_join(
        F.transform(key_columns(spec), lambda c: F.coalesce(F.try_element_at(row_image, c), F.lit(""))), "|"
    )


def salted_key(raw: Column) -> Column:
    return F.concat(F.substring(F.md5(raw), 1, 8), F.lit("_"), raw)


def row_key_or_fail(row_image: Column, spec: Column) -> Column:
    """The salted row key; a null key spec fails the job."""
    return F.when(spec.isNull(), F.raise_error(F.lit("flow has no row key spec"))).otherwise(
        salted_key(raw_key(row_image, spec))
    ).cast("string")
