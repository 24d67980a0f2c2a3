"""The corpus pipeline on small tables. All texts and insults are made up."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": ["ba", "na", "ma", "la", "ra"], "bb": ["schu", "kro", "tzi", "pfe", "gru"]}


def prose(kind, seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[kind], k=draw.randint(1, 4))) for _ in range(count))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t, lang in rows], SCHEMA)


def kept(stage, spark, rows, folder=""):
    found = stage(spark, frame(spark, rows), folder)
    assert found.columns == frame(spark, []).columns
    return sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)


def test_one_row_of_equal_texts_stays(spark):
    rows = [(5, "a b", None), (3, "a  b", None), (3, "a  b", None), (3, "c", None), (None, "a b", None), (None, "d", None), (None, "d", None), (7, None, None), (8, "", None)]
    assert kept(corpus_pipeline.drop_exact_copies, spark, rows) == sorted([(3, "a  b"), (3, "c"), (None, "d"), (7, None)], key=str)


def test_one_row_of_near_texts_stays(spark):
    one, other, third = prose("aa", 1, 900), prose("bb", 2, 900), prose("bb", 3, 900)
    rows = [(9, one + " x", None), (4, one, None), (4, one, None), (4, other, None), (None, third, None), (None, third + " ", None), (None, one, None)]
    found = kept(corpus_pipeline.drop_near_copies, spark, rows)
    assert [(i, t.strip()) for i, t in found] == sorted([(4, one), (4, other), (None, third)], key=str)


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, tmp_path, stage):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert stage(spark, frame(spark, []), str(tmp_path)).count() == 0


def test_whole_pipeline_keeps_clean_documents(spark, tmp_path):
    clean = [(i, prose(kind, i), kind) for i, kind in enumerate(["aa", "bb"] * 100)]
    toxic = [(1000 + i, prose("aa", 1000 + i) + " you grotling", "aa") for i in range(60)]
    copies = [(2000 + i, t.replace(" ", "  "), lang) for i, t, lang in clean[:30]]
    odd = [(3000, None, None), (3001, "", "aa"), (3002, "12 !!", None), (None, prose("bb", 7777), None)]
    frame(spark, clean + toxic + copies + odd).write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, 1, int(i >= 1000)) for i, _, _ in clean + toxic] + [(None, None, None)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {i for i, _, _ in clean} | {None}
