"""Packing tokenised documents into sequences of a fixed length.

Lengths are small integers, so the corpus is described by how many pieces have
each length. On these counts, gaps are closed by hashing exact complements: the
lengths at hand are indexed by single, pair and triple sums, and whole groups of
sequences are filled without a rest at once. What stays is packed best-fit. The
resulting plan has a number of steps that depends on the sequence length alone.
Pieces are then placed by their position in the order of lengths.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches, saved
from batchloom.operators.ordering import with_global_position


def pieces(
    docs: DataFrame,
    encode: Callable[[str], bytes],
    end_id: int,
    capacity: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: the token pieces of every document.

    ``encode`` gives ids as little-endian unsigned 32-bit integers; ``end_id``
    closes each document, so an empty or null text is one token. Only documents
    longer than ``capacity`` are cut; then all pieces but the first are full.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(encode)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        source, rows, encode = [], [], shared.value
        for k, text in enumerate(batch.column("text")):
            ids = encode(text.as_py() or "") + end
            total = len(ids) // 4
            cuts = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                source.append(k)
                rows.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), *[pa.int64()] * 3), strict=True)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        return pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(source)), *columns], names=names)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def _exact_complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One to three lengths at hand that add up to ``gap``, large ones first."""
    if gap < len(left) and left[gap]:
        return (gap,)
    have = left > 0
    for b in range(gap - 1, (gap - 1) // 2, -1):
        if have[b] and have[gap - b] and (2 * b != gap or left[b] > 1):
            return b, gap - b
    single = have.astype(np.int32)
    twice = np.zeros(2 * len(left), dtype=np.int32)
    twice[2 * np.flatnonzero(left == 1)] = 1  # the same piece can't be used twice
    pair_sums = np.convolve(single, single)
    pair_sums -= twice[: len(pair_sums)]
    for c in np.flatnonzero(have[1 : gap - 1])[::-1] + 1:
        if not pair_sums[gap - c]:
            continue
        for b in range(gap - c - 1, (gap - c - 1) // 2, -1):
            combination = (int(c), b, gap - int(c) - b)
            if all(left[x] >= n for x, n in Counter(combination).items()):
                return combination
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Groups of equal sequences ``(lengths in order, how many)`` that hold all pieces.

    ``counts`` says how many pieces there are of each length from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    groups = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1  # one piece is set aside while its complement is sought
            rest = _exact_complement(left, capacity - length) if length < capacity else ()
            left[length] += 1
            if rest is None:
                break
            use = Counter((length, *rest))
            times = min(int(left[x]) // n for x, n in use.items())
            for x, n in use.items():
                left[x] -= times * n
            groups.append(((length, *rest), times))

    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        count = int(left[length])
        while count:
            gap = next((g for g in range(length, capacity) if open_groups.get(g)), None)
            lengths, times = open_groups[gap].pop() if gap else ((), count)
            gap = gap or capacity
            fit = min(gap // length, count)
            used = min(times, count // fit)
            if used < times and lengths:
                open_groups[gap].append((lengths, times - used))
            open_groups.setdefault(gap - fit * length, []).append((lengths + (length,) * fit, used))
            count -= used * fit
    return groups + [group for same_gap in open_groups.values() for group in same_gap]


def pack(token_pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``token_pieces(doc_id, piece, start, length, ids_crc32)``.

    Every piece keeps its row. The pieces of a sequence lie one after another
    from offset 0 and hold at most ``capacity`` tokens. Sequence ids are gapless
    from 0. An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in token_pieces.groupBy("length").count().collect()}
    # Pieces sorted by length: each run of positions goes to consecutive sequences at one offset.
    position = dict(zip(sorted(counts), np.cumsum([0, *(counts[x] for x in sorted(counts))]).tolist(), strict=False))
    runs, sequence = [], 0
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            runs.append((position[length], sequence, offset))
            position[length] += times
            offset += length
        sequence += times
    first, sequences, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        at = batch.column("position").to_numpy() - 1
        run = np.searchsorted(first, at, side="right") - 1
        placed = [pa.array(sequences[run] + at - first[run]), pa.array(offsets[run])]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ordered = with_global_position(token_pieces.select(*names), ["length", "doc_id", "piece", "start", "ids_crc32"])
    fields = ", ".join(f"{n} {token_pieces.schema[n].dataType.simpleString()}" for n in names)
    return map_batches(ordered.select(*names, "position"), place, f"{fields}, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, encode: Callable[[str], bytes], end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise every document and pack its pieces; see :func:`pieces` and :func:`pack`."""
    return pack(saved(pieces(docs, encode, end_id, capacity, id_col, text_col), "token-pieces"), capacity)
