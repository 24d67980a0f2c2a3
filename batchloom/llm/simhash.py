"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``2 h`` bits share a variant that
differs from each in at most ``h`` bits. So every fingerprint emits all its
variants within ``h`` bits, variants are shuffled, and fingerprints that meet
on one are compared.

Variants are dealt to buckets by a hash that is linear over bits:
``bucket(x ^ mask) = bucket(x) ^ bucket(mask)``. A fingerprint therefore
travels once to each bucket that one of its variants falls into, and the
bucket's task writes out the variants. No bucket depends on how many
documents share a fingerprint, as equal fingerprints are merged first.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.components import connected_components
from batchloom.llm.tables import map_batches, saved

BITS = 64
#: Variants that one bucket's task holds at most, on average.
BUCKET_VARIANTS = 4_000_000
#: Fingerprints that are dealt out together, and by one task.
CHUNK, TASK_FINGERPRINTS = 4096, 8192


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The SimHash of the text's word shingles.

    Words are split at ASCII white space after A-Z became lower case. A bit is
    set if it is set in over half of the shingle hashes (XXH64), repeats
    included. A text of fewer words is one shingle; no word gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part : part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a signed long with the fingerprint's bits) of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=["doc_id", "fingerprint"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(source, run, "doc_id long, fingerprint long")


def ball(radius: int) -> np.ndarray:
    """All masks with at most ``radius`` set bits."""
    masks = [sum(1 << bit for bit in chosen) for k in range(radius + 1) for chosen in combinations(range(BITS), k)]
    return np.array(masks, dtype=np.uint64)


def bucket_of(values: np.ndarray, bucket_bits: int) -> np.ndarray:
    """A hash with ``bucket_of(x ^ y) == bucket_of(x) ^ bucket_of(y)``."""
    columns = np.random.default_rng(7).integers(1, 1 << 62, BITS, dtype=np.int64) & ((1 << bucket_bits) - 1)
    out = np.zeros(len(values), dtype=np.int64)
    for bit in range(BITS):
        out ^= np.where((values >> np.uint64(bit)) & np.uint64(1), columns[bit], 0)
    return out


def _star_links(own: np.ndarray, bucket: int, bucket_bits: int, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the fingerprints whose variants meet in ``bucket``.

    All that meet on one variant are linked to one of them. Within the bucket
    only the links that join groups are kept: one per fingerprint at most.
    """
    masks = ball(max_distance // 2)
    mask_bucket = bucket_of(masks, bucket_bits)
    order = np.argsort(mask_bucket, kind="stable")
    masks, mask_bucket = masks[order], mask_bucket[order]
    need = bucket_of(own, bucket_bits) ^ bucket
    low, high = np.searchsorted(mask_bucket, need, "left"), np.searchsorted(mask_bucket, need, "right")
    count = high - low
    source = np.repeat(np.arange(len(own)), count)
    step = np.arange(len(source)) - np.repeat(np.cumsum(count) - count, count)
    variants = own[source] ^ masks[np.repeat(low, count) + step]
    order = np.argsort(variants, kind="stable")
    variants, source = variants[order], source[order]
    new = np.concatenate(([True], variants[1:] != variants[:-1]))
    first = source[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    a, b = first[~new], source[~new]
    near = np.bitwise_count(own[a] ^ own[b]) <= max_distance
    pairs = np.unique(np.stack([a[near], b[near]]), axis=1)
    label = np.arange(len(own))
    while True:  # the smallest label spreads over the links
        least = label.copy()
        np.minimum.at(least, pairs[0], label[pairs[1]])
        np.minimum.at(least, pairs[1], label[pairs[0]])
        least = least[least]
        if np.array_equal(least, label):
            break
        label = least
    joined = np.flatnonzero(label != np.arange(len(own)))
    return own[joined], own[label[joined]]


def near_links(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``distinct(fingerprint)`` within ``max_distance`` bits.

    Links stand for groups: both ends of a link reach each other over fingerprints
    within ``max_distance`` bits, and each group is connected by its links.
    ``max_distance`` must be even.
    """
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even, so that variants can meet in the middle")
    count = distinct.count()
    variants = count * len(ball(max_distance // 2))
    bucket_bits = max(8, int(np.ceil(np.log2(max(1, variants) / BUCKET_VARIANTS))))
    reached = np.unique(bucket_of(ball(max_distance // 2), bucket_bits))

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for start in range(0, len(values), CHUNK):
                part = values[start : start + CHUNK]
                buckets = (bucket_of(part, bucket_bits)[:, None] ^ reached[None, :]).ravel()
                order = np.argsort(buckets, kind="stable")
                ids, first = np.unique(buckets[order], return_index=True)
                own = np.split(part[order // len(reached)], first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array([x.tobytes() for x in own], pa.binary())], names=["bucket", "own"]
                )

    def meet(key, group: pd.DataFrame) -> pd.DataFrame:
        own = np.frombuffer(b"".join(group["own"]), dtype=np.uint64)
        a, b = _star_links(own, int(key[0]), bucket_bits, max_distance)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    # A fingerprint grows to some kilobytes here, so few of them make a task.
    spread = distinct.select("fingerprint").repartition(count // TASK_FINGERPRINTS + 1)
    dealt = spread.mapInArrow(deal, "bucket long, own binary")
    return dealt.groupBy("bucket").applyInPandas(meet, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    ``fingerprint`` is 16 lower-case hexadecimal digits. Documents are linked
    when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links, the own id
    included. Ids are read as long integers. Texts without a word have fingerprint zero and are linked like any
    other. Rows with a null id get the component of their fingerprint, which is
    null if no row with that fingerprint has an id.
    """
    marked = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = saved(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = saved(near_links(distinct, max_distance), "fingerprint-links")
    a, b = distinct.toDF("a", "node_a"), distinct.toDF("b", "node_b")
    by_node = links.join(a, "a").join(b, "b").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
    components = connected_components(by_node).toDF("node", "component")
    groups = saved(
        distinct.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-components",
    )
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
