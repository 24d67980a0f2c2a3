"""Exact and near deduplication against brute force on small tables. All texts are made up."""

import hashlib
import re

import numpy as np
import pytest

from batchloom.llm import simhash
from batchloom.llm.block_naming import exact_duplicates
from batchloom.llm.components import connected_components

SCHEMA = "doc_id long, text string, name string, row string, key string"


def frame(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "n", "r", "k") for i, t in texts], SCHEMA)


TEXTS = [
    (5, "a b"), (3, "a \n\t b"), (9, "a b "), (1, None), (2, ""), (4, " "), (8, "x" * 40 + "y"), (7, "x" * 40 + "y"),
    (6, "x" * 40 + "z"), (10, "x" * 8), (11, "x" * 16), (12, "ä" * 9), (13, "ä" * 9), (None, "alone"), (None, "a b"), (14, "a b"),
]


@pytest.mark.parametrize("block_bytes", [1, 4, 4096])
def test_exact_duplicates_match_hashing(spark, block_bytes):
    rows = exact_duplicates(frame(spark, TEXTS), block_bytes=block_bytes).collect()
    groups = {}
    for doc_id, text in TEXTS:
        sha = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
        groups.setdefault(sha, []).append(doc_id)
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = groups[row["text_sha256"]]
        known = [i for i in ids if i is not None]
        assert row["doc_id"] in ids and row["group_size"] == len(ids)
        assert row["keep_id"] == min(known, default=None)
        assert row["kept"] == (row["doc_id"] == row["keep_id"])


def test_repeated_rows_keep_one(spark):
    rows = exact_duplicates(frame(spark, [(1, "same text")] * 3 + [(2, "same  text")])).collect()
    assert sum(r["kept"] for r in rows) == 1 and {r["group_size"] for r in rows} == {4}


def test_empty_tables(spark):
    nothing = frame(spark, [])
    assert exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 4), (10, 9), (9, 8), (20, 20), (None, 1), (7, 6), (7, 6)] + [(100 + i, 101 + i) for i in range(40)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found[x] for x in (1, 2, 3, 4)} == {1} and {found[x] for x in (8, 9, 10)} == {8}
    assert found[20] == 20 and found[7] == 6 and {found[100 + i] for i in range(41)} == {100}


def test_fingerprint_by_hand():
    import xxhash

    def slow(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \n", "One", "ÄB c D", "a b c d e f g a b c d", "a b c d e f", "w " * 500):
        assert simhash.fingerprint(text) == slow(text)
    assert simhash.fingerprint(None) == 0


def test_near_links_find_every_pair(spark):
    random = np.random.default_rng(4)
    centres = random.integers(0, 1 << 63, 30, dtype=np.uint64)
    values = {int(c) for c in centres} | {0, 1}
    for centre in centres:
        for _ in range(6):
            flips = random.choice(64, random.integers(1, 7), replace=False)
            values.add(int(centre) ^ int(sum(1 << int(b) for b in flips)))
    own = np.array(sorted(values), dtype=np.uint64)
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in own.view(np.int64)], "fingerprint long"))
    found = {tuple(np.array([r["a"], r["b"]], dtype=np.int64).view(np.uint64).tolist()) for r in links.collect()}

    def groups(pairs):
        label = {int(v): int(v) for v in own}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                least = min(label[a], label[b])
                changed |= label[a] != least or label[b] != least
                label[a] = label[b] = least
        return label

    near = [(int(a), int(b)) for a in own for b in own if a < b and (int(a) ^ int(b)).bit_count() <= 4]
    assert groups(found) == groups(near)


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        simhash.near_links(spark.createDataFrame([(1,)], "fingerprint long"), max_distance=3)


def test_texts_without_words_are_one_group(spark):
    rows = simhash.near_duplicates(frame(spark, [(4, None), (2, ""), (3, " \t"), (9, "some words that stand alone here"), (None, "")])).collect()
    assert {r["component_id"] for r in rows if r["fingerprint"] == "0" * 16} == {2}
    assert [r["component_id"] for r in rows if r["doc_id"] == 9] == [9]
