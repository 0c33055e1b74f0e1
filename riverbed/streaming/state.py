"""Keyed streaming state for order-dependent operators.

Each operator is ``groupBy(keys).applyInPandasWithState(fold, ...)``. Spark
hands a key's rows of one micro-batch to ``fold`` as Arrow-backed pandas
frames; the fold sorts them by the order column, continues from the stored
state and emits only finished results. State holds accumulators (counts,
sums, the open buffer's text), never the rows themselves, and is kept in the
checkpointed state store, so a restarted query resumes where it stopped.

The streaming results equal the batch forms when a key's rows do not arrive
out of order across micro-batches; rows within a micro-batch may come in
any order. A key's rows of one micro-batch meet in one task, so micro-batch
size is bounded at the source (files or offsets per trigger).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbed.operators.journeys import EVENT_TYPES, PURCHASE


def _rows(pdfs: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


def count_windows_stream(stream: DataFrame, key: str, order: str, value: str, n: int, first: str | None = None) -> DataFrame:
    """Complete count windows per key: key, window_no, value_sum and the first row's ``first``."""
    if n < 1:
        raise ValueError(f"window size must be at least 1, got {n}")
    first_type = dict(stream.dtypes).get(first, "string") if first else "string"
    out_schema = f"{key} {dict(stream.dtypes)[key]}, window_no bigint, value_sum bigint, first_value {first_type}"
    state_schema = f"done bigint, cnt bigint, total bigint, first_value {first_type}"

    def fold(k, pdfs, state: GroupState):
        rows = _rows(pdfs, [order])
        if rows.empty:
            return
        done, cnt, total, first_v = state.get if state.exists else (0, 0, 0, None)
        vals = rows[value].to_numpy(dtype="int64")
        firsts = rows[first].to_numpy(dtype=object) if first else np.full(len(rows), None, dtype=object)
        pos = cnt + np.arange(len(vals))
        win = pos // n
        complete = (cnt + len(vals)) // n
        sums = pd.Series(vals).groupby(win).sum()
        starts = pd.Series(np.arange(len(vals))).groupby(win).min()
        out = []
        for w in range(complete):
            s = int(sums.get(w, 0)) + (total if w == 0 else 0)
            f = first_v if (w == 0 and cnt > 0) else firsts[int(starts[w])]
            out.append((k[0], done + w + 1, s, f))
        tail = win == complete
        if complete == 0:
            new = (done, cnt + len(vals), total + int(vals.sum()), first_v if cnt > 0 else firsts[0])
        else:
            t_vals = vals[tail]
            new = (done + complete, int(tail.sum()), int(t_vals.sum()), firsts[tail][0] if tail.any() else None)
        state.update(new)
        if out:
            yield pd.DataFrame(out, columns=[key, "window_no", "value_sum", "first_value"])

    return stream.groupBy(key).applyInPandasWithState(fold, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def running_totals_stream(stream: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """A row per input row: key, order value and the key's new running total."""
    dt = dict(stream.dtypes)
    out_schema = f"{key} {dt[key]}, {order} {dt[order]}, total bigint"

    def fold(k, pdfs, state: GroupState):
        rows = _rows(pdfs, [order])
        if rows.empty:
            return
        carried = state.get[0] if state.exists else 0
        totals = carried + rows[value].to_numpy(dtype="int64").cumsum()
        state.update((int(totals[-1]),))
        yield pd.DataFrame({key: rows[key], order: rows[order], "total": totals})

    return stream.groupBy(key).applyInPandasWithState(fold, out_schema, "total bigint", "append", GroupStateTimeout.NoTimeout)


def word_totals_stream(words: DataFrame) -> DataFrame:
    """For every occurrence of a word, the word and its total so far."""

    def fold(k, pdfs, state: GroupState):
        seen = sum(len(p) for p in pdfs)
        if not seen:
            return
        before = state.get[0] if state.exists else 0
        state.update((before + seen,))
        yield pd.DataFrame({"word": [k[0]] * seen, "total": np.arange(before + 1, before + seen + 1, dtype="int64")})

    return words.groupBy("word").applyInPandasWithState(fold, "word string, total bigint", "seen bigint", "append",
                                                        GroupStateTimeout.NoTimeout)


def delimiter_segments_stream(stream: DataFrame, keys: list[str], order: str, value: str, delimiter: int = 1) -> DataFrame:
    """Segments closed by the delimiter. With no keys the whole stream is one group,
    which is serial by nature."""
    grouped = stream if keys else stream.withColumn("_stream", F.lit(0))
    group_keys = keys or ["_stream"]
    dt = dict(grouped.dtypes)
    key_schema = ", ".join(f"{k} {dt[k]}" for k in group_keys)
    out_schema = f"{key_schema}, closing_seq bigint, size int, text string"

    def fold(k, pdfs, state: GroupState):
        rows = _rows(pdfs, [order])
        if rows.empty:
            return
        size, text = state.get if state.exists else (0, "")
        out = []
        for seq, v in zip(rows[order].tolist(), rows[value].tolist()):
            if v == delimiter:
                if size:
                    out.append((*k, seq, size, text))
                size, text = 0, ""
            else:
                size, text = size + 1, text + f"{v} "
        state.update((size, text))
        if out:
            yield pd.DataFrame(out, columns=[*group_keys, "closing_seq", "size", "text"])

    result = grouped.groupBy(*group_keys).applyInPandasWithState(fold, out_schema, "size int, text string", "append",
                                                                  GroupStateTimeout.NoTimeout)
    return result if keys else result.drop("_stream")


PATH_OUTPUT = ("path_no int, purchase_path_length int, n_view int, n_add int, n_remove int, n_purchase int, "
               "closed_offset bigint, closed_at timestamp")


def purchase_paths_stream(events: DataFrame, user: str, channel: str, etype: str, time: str, offset: str,
                          arrival: str) -> DataFrame:
    """Closed purchase paths per (user, channel); state is the path number and open counts."""
    dt = dict(events.dtypes)
    out_schema = f"{user} {dt[user]}, {channel} {dt[channel]}, {PATH_OUTPUT}"
    state_schema = "paths int, n_view int, n_add int, n_remove int, n_purchase int"
    columns = [user, channel, "path_no", "purchase_path_length", "n_view", "n_add", "n_remove", "n_purchase",
               "closed_offset", "closed_at"]
    type_codes = {t: i for i, t in enumerate(EVENT_TYPES)}
    purchase_code = type_codes[PURCHASE]

    def fold(k, pdfs, state: GroupState):
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = frames[0] if len(frames) == 1 else pd.concat(frames, ignore_index=True)
        order = np.lexsort((rows[offset].to_numpy(), rows[time].to_numpy()))
        codes = rows[etype].map(type_codes).to_numpy()[order].astype("int64")
        offsets = rows[offset].to_numpy()[order]
        arrivals = rows[arrival].to_numpy()[order]
        paths, *open_counts = state.get if state.exists else (0, 0, 0, 0, 0)
        counts = np.zeros((len(codes), 4), dtype="int64")
        counts[np.arange(len(codes)), codes] = 1
        ends = np.flatnonzero(codes == purchase_code)
        carried = np.array(open_counts, dtype="int64")
        if len(ends):
            starts = np.concatenate([[0], ends[:-1] + 1])
            per_path = np.add.reduceat(counts[: ends[-1] + 1], starts, axis=0)
            per_path[0] += carried
            tail = counts[ends[-1] + 1:].sum(axis=0)
            n = len(ends)
            out = pd.DataFrame({
                user: [k[0]] * n, channel: [k[1]] * n,
                "path_no": np.arange(paths + 1, paths + n + 1, dtype="int32"),
                "purchase_path_length": per_path.sum(axis=1).astype("int32"),
                "n_view": per_path[:, 0].astype("int32"), "n_add": per_path[:, 1].astype("int32"),
                "n_remove": per_path[:, 2].astype("int32"), "n_purchase": per_path[:, 3].astype("int32"),
                "closed_offset": offsets[ends], "closed_at": arrivals[ends],
            }, columns=columns)
            state.update((paths + n, *[int(c) for c in tail]))
            yield out
        else:
            state.update((paths, *[int(c) for c in carried + counts.sum(axis=0)]))

    return events.groupBy(user, channel).applyInPandasWithState(fold, out_schema, state_schema, "append",
                                                                 GroupStateTimeout.NoTimeout)
