"""Byte-level BPE, token counts and packing on small tables. All texts are made up."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchloom.llm import byte_bpe, packing
from batchloom.llm.token_counts import PieceCounter, token_counts

TEXTS = [None, "", " ", "a  b\n\n c", "It's 12 o'clock!!  \n", "x" * 300, " " * 300 + "y", "déjà vu 漢字 🎉" * 30, "word " * 200, "<|endoftext|>", "a b", "a b"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks(folder):
    return byte_bpe.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


@pytest.mark.parametrize(("chunk", "overlap"), [(32768, 512), (40, 8), (64, 32)])
def test_round_trip_equals_the_library(spark, ranks, chunk, overlap):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.decode(byte_bpe.encode(docs(spark), ranks, chunk_chars=chunk, overlap_chars=overlap), ranks).collect()
    assert len(coded) == len(TEXTS)
    for row in coded:
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


SPACES = [" ", "\t", "\n", "\r\n", " \u2028"]


def test_long_white_space_is_split_as_the_pattern_does(ranks, monkeypatch):
    codec, draw = byte_bpe.Codec(ranks), random.Random(4)
    texts = ["".join(draw.choices([*SPACES, "\x1c", "a", "!", "1", "'s"], k=draw.randint(0, 60))) for _ in range(2000)]
    expected = [codec.encode(t) for t in texts]
    monkeypatch.setattr(byte_bpe, "LONG_SPACE", 2)
    monkeypatch.setattr(byte_bpe, "_LONG_SPACE_RUN", re.compile(r"[ \t\n\r\u2028]{2,}"))
    assert [codec.encode(t) for t in texts] == expected


def test_a_million_spaces(spark, ranks):
    texts = [form.format(sign * 1_000_000) for sign in " \t\n" for form in ("{}", "a{0} b{0}!")]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(8)
    coded = byte_bpe.decode(byte_bpe.encode(frame, ranks), ranks)
    assert all(bytes(r["decoded"]).decode() == texts[r["doc_id"]] for r in coded.collect())
    found = {r["doc_id"]: r["tokens"] for r in packing.pack_documents(frame, byte_bpe.Codec(ranks).encode, 2).groupBy("doc_id").agg(F.sum("length").alias("tokens")).collect()}
    assert found == {r["doc_id"]: r["n"] + 1 for r in coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n")).collect()}
    # A run is as many tokens longer as its spaces are more.
    assert found[0] - 1 == 1_000_000


def test_json_vocabulary_gives_the_same_ids(folder, ranks):
    own = byte_bpe.read_json_ranks(f"{folder}/byte_bpe_50k.json")
    assert own == ranks
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    codec = byte_bpe.Codec(own)
    for text in filter(None, TEXTS):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def greedy(word, pieces, marker=b" "):
    """Longest match from the left, started over after each piece."""
    rest, count = marker + word.encode() if word else b"", 0
    while rest:
        length = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), None)
        if length is None:
            return 1
        rest, count = rest[length:], count + 1
    return count


@pytest.mark.parametrize("pieces", [
    {b" a", b" ab", b"b", b"bc", b"cde", b"c", b"d", b" abcdx", b"ab", b"a"},
    {b" ", b"a", b"aaa", b"ab", b" aab", b"bb"},
    {b" abcd", b" a", b"b", b"cd"},
    set(),
])
def test_piece_counts_equal_greedy_matching(pieces):
    counter, draw = PieceCounter(pieces), random.Random(2)
    for _ in range(3000):
        word = "".join(draw.choice("abcdx") for _ in range(draw.randint(0, 9)))
        assert counter.count(word) == greedy(word, pieces), word


def test_token_count_rows(spark):
    rows = token_counts(docs(spark, [None, "", "ab, ab"]), [b" ", b"a", b"ab", b","]).collect()
    assert [(r["doc_id"], r["n_words"], r["n_tokens"]) for r in rows] == [(0, 0, 0), (1, 0, 0), (2, 3, 6)]


@pytest.mark.parametrize("lengths", [
    [8] * 5, [1] * 17, [5, 3, 4, 4, 2, 2, 4, 8, 1], [5] * 3, [3, 3, 2] * 100, [7], []
])
def test_plan_holds_every_piece_once(lengths):
    groups = packing.plan_sequences(Counter(lengths), 8)
    held = Counter()
    for content, times in groups:
        assert times > 0 and sum(content) <= 8
        for length in content:
            held[length] += times
    assert held == Counter(lengths)


def test_exact_complements_leave_no_gap():
    groups = packing.plan_sequences({600: 40, 424: 40, 500: 9, 300: 9, 224: 9}, 1024)
    assert sum(times for _, times in groups) == 49


@pytest.mark.parametrize("seed", range(3))
def test_plan_is_near_the_lower_bound(seed):
    lengths = np.random.default_rng(seed).integers(1, 513, 20_000)
    groups = packing.plan_sequences(Counter(lengths.tolist()), 1024)
    assert sum(times for _, times in groups) <= -(-int(lengths.sum()) // 1024) + 2


def test_packed_documents(spark, ranks):
    codec = byte_bpe.Codec(ranks)
    rows = packing.pack_documents(docs(spark), codec.encode, 2, capacity=16).collect()
    ids = {i: np.frombuffer(codec.encode(t or ""), "<u4").tolist() + [2] for i, t in enumerate(TEXTS)}
    for doc_id, own in ids.items():
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces))) and sum(r["length"] for r in pieces) == len(own)
        assert all(r["length"] == 16 for r in pieces[1:])
        for r in pieces:
            part = np.array(own[r["start"] : r["start"] + r["length"]], "<u4")
            assert zlib.crc32(part.tobytes()) == r["ids_crc32"]
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for content in sequences.values():
        end = 0
        for offset, length in sorted(content):
            assert offset == end
            end += length
        assert end <= 16


def test_packing_nothing(spark, ranks):
    assert packing.pack_documents(docs(spark, []), byte_bpe.Codec(ranks).encode, 2).count() == 0
