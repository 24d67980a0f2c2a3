"""Byte-level BPE encoding and decoding of whole documents.

Long texts are cut into overlapping chunks that are pre-tokenised in parallel.
A chunk may start inside a word, but two scans that share one boundary agree
on everything after it, so chunks are stitched at the first boundary that both
find in their overlap. The pieces between the seams are then encoded apart from
each other and their ids are put together in order. Decoding looks up the raw
bytes of every id and joins them.
"""

from __future__ import annotations

import base64
import json
from array import array
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches, saved

#: How a text is split before merging; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: From this many white-space characters in a row on, they are split off before the pattern is applied,
#: as the library's stack overflows when it matches some 700,000 at once.
LONG_SPACE = 100_000
_LONG_SPACE_RUN = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE},}}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_json_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a tokenizer's JSON file, whose tokens spell each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    vocabulary = content["model"]["vocab"].items()
    return {bytes(byte_of[c] for c in token): rank for token, rank in vocabulary if token not in special}


class Codec:
    """Encoder and decoder of one vocabulary; ships its ranks and builds the rest once per copy."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _pieces(self) -> dict[int, bytes]:
        return {rank: piece for piece, rank in self.ranks.items()}

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        ids, start = array("I"), 0
        for space in _LONG_SPACE_RUN.finditer(text) if len(text) >= LONG_SPACE else ():
            # By the pattern, white space is one match up to the last character before a word.
            end = space.end() - (space.end() < len(text))
            ids.extend(self._encoding.encode_ordinary(text[start : space.start()]))
            ids.extend(self._encoding._encode_single_piece(text[space.start() : end]))
            start = end
        ids.extend(self._encoding.encode_ordinary(text[start:]))
        return ids.tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def boundaries(text: str, at_end: bool) -> list[int]:
    """Where pre-tokens end after a character that is not white space.

    A text cut at such places is pre-tokenised part by part as it is as a whole.
    Unless the text ends there (``at_end``), its last pre-token may go on and
    doesn't count.
    """
    ends = [m.end() for m in regex.finditer(SPLIT_PATTERN, text) if not text[m.end() - 1].isspace()]
    return ends if at_end else [e for e in ends if e < len(text)]


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = 32768,
    overlap_chars: int = 512,
) -> DataFrame:
    """``doc_id, ids`` of every row; ``ids`` holds little-endian unsigned 32-bit integers.

    A null or empty text has no ids. If two chunks share no boundary in their
    overlap (one pre-token is longer than that), the document is encoded whole.
    """
    if not 0 < overlap_chars <= chunk_chars // 2:
        raise ValueError("overlap_chars must be positive and at most half of chunk_chars")
    codec = docs.sparkSession.sparkContext.broadcast(Codec(ranks))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > chunk_chars

    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = pa.array([codec.value.encode(t.as_py()) for t in batch.column("text")], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], ids], names=[*batch.schema.names[:-1], "ids"])

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (k, part, start + chunk_chars >= len(text), text[start : start + chunk_chars + overlap_chars])
            for k, text in enumerate(batch.column("text").to_pylist())
            for part, start in enumerate(range(0, len(text), chunk_chars))
        ]
        source, part, last, text = map(list, zip(*rows, strict=True))
        row, doc_id = (batch.column(name).take(pa.array(source)) for name in ("row", "doc_id"))
        columns = [row, doc_id, pa.array(part, pa.int32()), pa.array(last), pa.array(text)]
        return pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", "part", "last", "text"])

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        ends = [boundaries(t.as_py(), last.as_py()) for t, last in zip(batch.column("text"), batch.column("last"), strict=True)]
        head = pa.array([[e for e in x if e <= overlap_chars] for x in ends], pa.list_(pa.int32()))
        tail = pa.array([[e - chunk_chars for e in x if e > chunk_chars] for x in ends], pa.list_(pa.int32()))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], head, tail], names=["row", "part", "head", "tail"])

    def between(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = zip(*(batch.column(name).to_pylist() for name in ("text", "begin", "finish")), strict=True)
        ids = pa.array([codec.value.encode(text[a:b]) for text, a, b in spans], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns[:3], ids], names=["row", "doc_id", "part", "ids"])

    numbered = texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = map_batches(numbered, cut, f"row long, doc_id {id_type}, part int, last boolean, text string")
    chunks = saved(chunks.repartition("row", "part"), "text-chunks")

    found = saved(
        map_batches(chunks.select("row", "part", "last", "text"), scan, "row long, part int, head array<int>, tail array<int>"),
        "chunk-boundaries",
    )
    before = found.select("row", (F.col("part") + 1).alias("part"), "tail")
    seams = (
        found.drop("tail")
        .join(before, ["row", "part"])
        .select("row", "part", F.array_min(F.array_intersect("head", "tail")).alias("seam"))
    )
    seams = saved(seams, "chunk-seams")
    torn = seams.where("seam is null").select("row").distinct()
    begin = seams.select("row", "part", F.col("seam").alias("begin"))
    finish = seams.select("row", (F.col("part") - 1).alias("part"), (F.col("seam") + chunk_chars).alias("finish"))
    stitched = (
        chunks.join(torn, "row", "left_anti")
        .join(begin, ["row", "part"], "left")
        .join(finish, ["row", "part"], "left")
        .select("row", "doc_id", "part", "text", F.coalesce("begin", F.lit(0)).alias("begin"), F.coalesce("finish", F.length("text")).alias("finish"))
    )
    encoded = map_batches(stitched, between, f"row long, doc_id {id_type}, part int, ids binary")
    whole_again = (
        chunks.join(torn, "row")
        .groupBy("row")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.struct("part", F.substring("text", 1, chunk_chars).alias("text")))).alias("parts"))
        .select("doc_id", F.array_join("parts.text", "").alias("text"))
    )
    in_order = F.array_sort(F.collect_list(F.struct("part", F.hex("ids").alias("ids"))))
    joined = encoded.groupBy("row").agg(F.first("doc_id").alias("doc_id"), in_order.alias("parts"))
    joined = joined.select("doc_id", F.unhex(F.array_join("parts.ids", "")).alias("ids"))
    schema = f"doc_id {id_type}, ids binary"
    return map_batches(texts.where(~is_long), whole, schema).unionAll(joined).unionAll(map_batches(whole_again, whole, schema))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to every row."""
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(ranks))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("ids").to_pylist()
        decoded = pa.array([None if x is None else codec.value.decode(x) for x in ids], pa.binary())
        return pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return map_batches(encoded, run, f"{fields}, decoded binary")
