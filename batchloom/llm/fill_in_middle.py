"""Fill-in-the-middle training texts.

A text is cut at two random places between its words, and its parts are written in
another order, so that a model learns to fill a gap from both of its sides.

Cut places are ranks among the text's units (a word with the white space before
it), while a text is sliced by code points. An indexable skip list leads from one to
the other: every link knows how many units and how many code points it skips, so a
descent from the longest links to the shortest adds up both until it stands exactly
at the rank.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches

#: A word with the white space before it, or white space at the end.
UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the next lane skips.
FAN_OUT = 16


class SkipList:
    """Lanes of links over a row of units; the links of lane ``k`` skip ``FAN_OUT ** k`` units, the last one fewer."""

    def __init__(self, code_points: list[int]):
        lane = (np.ones(len(code_points), np.int64), np.array(code_points, np.int64))
        self.lanes = [lane]
        while len(lane[0]) > FAN_OUT:
            starts = np.arange(0, len(lane[0]), FAN_OUT)
            lane = tuple(np.add.reduceat(widths, starts) for widths in lane)
            self.lanes.append(lane)

    def code_points_before(self, rank: int) -> int:
        """How many code points the first ``rank`` units have."""
        link = passed = before = 0
        for units, code_points in reversed(self.lanes):
            while link < len(units) and passed + units[link] <= rank:
                passed += int(units[link])
                before += int(code_points[link])
                link += 1
            link *= FAN_OUT
        return before


def rearrange(text: str, key: str, percent: int = 50, suffix_first_percent: int = 80) -> tuple[int, str, int | None, int | None, str]:
    """``units, form, prefix_chars, middle_chars, output`` of one text.

    The SHA-256 digest of ``key`` decides the cuts and the form, so the same
    document is always cut alike. ``form`` is ``plain`` (the text as it is), ``psm``
    (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle). Texts that are empty
    or hold a marker stay plain.
    """
    widths = list(map(len, UNITS.findall(text)))
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chance % 100 >= percent or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)):
        return len(widths), "plain", None, None, text
    places = SkipList(widths)
    a, b = (places.code_points_before(rank) for rank in sorted((one % (len(widths) + 1), two % (len(widths) + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first_percent:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return len(widths), form, len(prefix), len(middle), output


def fill_in_middle(
    docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, units, form, prefix_chars, middle_chars, output`` of every row; see :func:`rearrange`.

    ``seed`` and the id decide the cuts, so rows of one id are cut by the same
    numbers; a null id counts as an empty one. A null text counts as empty.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = {"units": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = ["" if i is None else str(i) for i in batch.column("doc_id").to_pylist()]
        rows = (rearrange(t.as_py() or "", f"{seed}:{i}", percent, suffix_first_percent) for i, t in zip(ids, batch.column("text"), strict=True))
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", *kinds])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return map_batches(texts, run, f"doc_id {id_type}, units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made ``output`` of."""
    middle = F.substring_index(output, MIDDLE, -1)
    others = F.substr(F.substring_index(output, MIDDLE, 1), F.lit(len(PREFIX) + 1))
    psm = F.concat(F.substring_index(others, SUFFIX, 1), middle, F.substring_index(others, SUFFIX, -1))
    spm = F.concat(F.substring_index(others, PREFIX, -1), middle, F.substring_index(others, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
