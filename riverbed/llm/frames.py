"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words and is stripped from line keys, as a regular expression class.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or ``name`` with a number, whichever no column of ``df`` has (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    return next(n for n in itertools.chain([name], (f"{name}_{i}" for i in itertools.count(1))) if n.lower() not in taken)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def strip_space(text: Column) -> Column:
    """``text`` without the separating white space at both ends."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def hashed_sample(rows: DataFrame, count: int, key: str, total: int | None = None) -> DataFrame:
    """The ``count`` rows with the smallest hash of ``key``, in that order.

    Only rows below a cutoff taken from the number of all rows are sorted, a few
    more than wanted, so one task never gets a share of every other task's rows.
    ``total`` is that number, if it is known. A table that mostly repeats a few keys may give fewer.
    """
    total = rows.count() if total is None else total
    share, place = (count + 8 * math.sqrt(count) + 8) / max(total, 1), F.xxhash64(key)
    if share < 1:
        rows = rows.where(place < F.lit(int(share * 2**64) - 2**63))
    return rows.orderBy(place, key).limit(count)
