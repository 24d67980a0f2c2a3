"""Cuts for filling in the middle. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from batchloom.llm.fill_in_middle import UNITS, SkipList, fill_in_middle, rearrange, restored


def test_skip_list_adds_up_widths():
    draw = random.Random(3)
    for size in (0, 1, 15, 16, 17, 255, 256, 257, 5000):
        widths = [draw.randint(1, 30) for _ in range(size)]
        places = SkipList(widths)
        for rank in {0, size, size // 2, size // 3, max(0, size - 1), min(16, size)}:
            assert places.code_points_before(rank) == sum(widths[:rank])


def test_units_cover_the_text():
    text = " äb  c\n\n\U0001f600 d e\x1c \t"
    assert UNITS.findall(text) == [" äb", "  c", "\n\n\U0001f600", " d e\x1c", " \t"]


ODD = [None, "", " ", "one", "with <S> inside", "ä \U0001f600 " * 50, "x < y <", "a\r\nb\r\n", " " * 100_000 + "x", "word " * 200_000]


@pytest.mark.parametrize("suffix_first", [0, 100])
def test_texts_are_restored(spark, suffix_first):
    rows = [(i, text, "mine") for i, text in enumerate(ODD * 3)] + [(None, "a b c d", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = fill_in_middle(docs, percent=100, suffix_first_percent=suffix_first)
    found = cut.withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    texts = {i: text or "" for i, text, _ in rows}
    assert len(found) == len(rows)
    for row in found:
        text = texts[row["doc_id"]]
        assert row["back"] == text and row["units"] == len(UNITS.findall(text))
        if text in ("", "with <S> inside"):
            assert (row["form"], row["prefix_chars"], row["middle_chars"]) == ("plain", None, None)
        else:
            assert row["form"] == ("spm" if suffix_first else "psm")
            middle = text[row["prefix_chars"] :][: row["middle_chars"]]
            assert row["output"].endswith("<M>" + middle)


def test_shares_of_forms():
    forms = [rearrange("some words to cut", f"42:{i}")[1] for i in range(4000)]
    assert abs(forms.count("plain") / 4000 - 0.5) < 0.03 and abs(forms.count("spm") / 4000 - 0.4) < 0.03


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id string, text string")).count() == 0
