"""Runs of words that repeat with a fixed period.

A run is a stretch of words in which every word equals the one ``period`` words
before it. Such a stretch is a diagonal of matches between the text and itself,
so a text is read once from left to right: every word meets its earlier
occurrences, each of which adds one to the match length of its lag, and a lag that
finds no match any more ends a diagonal, which is reported at once if it is long
enough.

The table of matches stays sparse, as only occurrences that a run can use are
followed. With ``width`` the smallest power of two that is no less than the lag, the
``width`` words from there on must recur as well, and nowhere nearer. A run that
holds three periods or more has no other matches: were there a nearer one, its
period would not be the smallest. So each word meets at most one earlier occurrence
per width, also in a text of one word repeated many times.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def earlier_occurrences(ids: np.ndarray, min_periods: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``width, places, lags``: the matches to follow of every width, by place.

    ``ids`` are numbers that stand for the words. Windows of doubled width get
    their numbers from pairs of the numbers before.
    """
    names, width = ids.astype(np.int64), 1
    while min_periods * (width // 2 + 1) <= len(ids):
        order = np.argsort(names, kind="stable")
        ordered = names[order]
        again = ordered[1:] == ordered[:-1]
        if not again.any():
            return
        lag = np.zeros(len(names), np.int64)
        lag[order[1:]] = np.where(again, order[1:] - order[:-1], 0)
        places = np.flatnonzero((lag > width // 2) & (lag <= width))
        if len(places):
            yield width, places, lag[places]
        number = np.empty(len(names), np.int64)
        number[order] = np.cumsum(np.concatenate(([True], ~again)))
        names = number[:-width] * (len(ids) + 1) + number[width:]
        width *= 2


def find_runs(ids: np.ndarray, min_length: int = 6, min_periods: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then by period.

    A run can't be extended, has no smaller period, and holds at least
    ``min_length`` words and ``min_periods`` periods.
    """
    if min_periods < 3:
        raise ValueError("min_periods must be at least 3, so that the nearest match tells the period")
    found = []
    for width, places, lags in earlier_occurrences(ids, min_periods):
        matched, active, previous = 0, 0, -1

        def end(width=width) -> None:
            # The last match goes on over the other words of its window.
            length = active + matched + width - 1
            if length >= max(min_length, min_periods * active):
                found.append((previous - matched + 1 - active, length, active))

        for place, lag in zip(places.tolist(), lags.tolist(), strict=True):
            if lag == active and place == previous + 1:
                matched += 1
            else:
                if active:
                    end()
                active, matched = lag, 1
            previous = place
        end()
    return sorted(found, key=lambda run: (run[0], run[2]))


def _read(text: str) -> tuple:
    """Number of words, runs, the strongest run, and the text with each run's first period only."""
    words = text.encode().split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
    repeated = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        repeated[start + period] += 1
        repeated[start + length] -= 1
    kept = words if not runs else [w for w, n in zip(words, np.cumsum(repeated).tolist(), strict=False) if not n]
    strongest = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
    names = ("start", "length", "period")
    as_structs = [dict(zip(names, run, strict=True)) for run in runs]
    return len(words), as_structs, strongest and dict(zip(names, strongest, strict=True)), b" ".join(kept).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, strongest, collapsed`` of every row.

    Words are split at ASCII white space and numbered from 0. ``runs`` holds
    ``start, length, period`` of each run of at least 6 words and 4 periods;
    ``strongest`` is the one with the most periods, the first and then the one of the
    smallest period among equals, and null if there is none. ``collapsed`` is the text
    without the words that repeat a run's first period, joined by single spaces. A
    null text counts as empty; repeated and null ids stay rows of their own.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    fields = [("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("strongest", _RUN), ("collapsed", pa.string())]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = zip(*(_read(t.as_py() or "") for t in batch.column("text")), strict=True)
        arrays = [pa.array(values, kind) for values, (_, kind) in zip(columns, fields, strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names=["doc_id", *(name for name, _ in fields)])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, run, f"doc_id {id_type}, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string")


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
