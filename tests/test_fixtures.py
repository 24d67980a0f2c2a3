"""Small hand-made inputs with answers worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from batchloom.operators import cluster as K
from batchloom.operators.joins import join, lookup
from batchloom.plans import corpus, movies, products, staff, trips
from batchloom.sources import read_lines_with_offsets
from batchloom.operators.text import token_offsets, inverted_index, word_count
from tests.conftest import lines_frame, write_files

DOC_A = "to be or\nnot to be\n"
DOC_B = " to  café be \n\nx\ty\n"


@pytest.fixture()
def text_lines(spark, tmp_path):
    folder = write_files(tmp_path / "docs", {"a": DOC_A, "b": DOC_B})
    return read_lines_with_offsets(spark, folder)


def test_line_offsets(text_lines):
    got = sorted((r.file_name, r.line_offset, r.line) for r in text_lines.collect())
    assert got == [("a", 0, "to be or"), ("a", 9, "not to be"), ("b", 0, " to  café be "), ("b", 15, ""), ("b", 16, "x\ty")]


def test_whitespace_word_count(text_lines):
    got = {r.word: r["count"] for r in word_count(text_lines).collect()}
    assert got == {"to": 3, "be": 3, "or": 1, "not": 1, "café": 1, "x": 1, "y": 1}


def test_space_word_count_counts_the_empty_word(text_lines):
    got = {r.word: r["count"] for r in word_count(text_lines, rule="space").collect()}
    assert got == {"": 3, "to": 3, "be": 3, "or": 1, "not": 1, "café": 1, "x\ty": 1}


def test_inverted_index_offsets_keep_the_intended_drift(text_lines):
    index = {r.word: [(p.file_name, p.offset) for p in r.postings] for r in inverted_index(token_offsets(text_lines)).collect()}
    assert index["to"] == [("a", 0), ("a", 13), ("b", 0)]
    assert index["be"] == [("a", 3), ("a", 16), ("b", 8)]
    assert index["café"] == [("b", 3)]
    assert index["x"] == [("b", 16)] and index["y"] == [("b", 18)]


def test_index_text_format(spark, text_lines):
    rows = {r.word: r.line for r in corpus.index_text(corpus.index_postings(text_lines)).collect()}
    assert rows["to"] == "to\ta: 0 a: 13 b: 0 "


STAFF = ["1|D1|3500000|alpha", "2|D1|3499999|beta", "3|D2| 5000000 |gamma", "4|D2|4200000|delta",
         "5|D3|4200000|epsilon", "6|D3|9000000", "7||8000000|zeta"]


def test_salary_selection_collapses_empty_fields(spark):
    got = sorted(tuple(r) for r in staff.salary_selection(lines_frame(spark, STAFF)).collect())
    assert got == [(1, 3500000), (3, 5000000), (4, 4200000), (5, 4200000)]


def test_top_salaries_lowest_first(spark):
    got = [r.emp_id for r in staff.top_salaries(lines_frame(spark, STAFF), 3).orderBy("position").collect()]
    assert got == [4, 5, 3]
    got2 = [r.emp_id for r in staff.top_salaries(lines_frame(spark, STAFF), 2).orderBy("position").collect()]
    assert got2 == [4, 3]


def test_top_salaries_keep_repeated_rows(spark):
    lines = STAFF + ["3|D2| 5000000 |gamma"]
    got = [r.emp_id for r in staff.top_salaries(lines_frame(spark, lines), 2).orderBy("position").collect()]
    assert got == [3, 3]


def test_top_k_rejects_non_positive_k(spark):
    with pytest.raises(ValueError):
        staff.top_salaries(lines_frame(spark, STAFF), 0)


@pytest.fixture()
def prods(spark):
    return spark.createDataFrame([(1, 100, "K1"), (2, 200, "K1"), (3, 300, "K2"), (4, 400, "K9")],
                                 "product_id long, price int, code string")


def codes_frame(spark, extra=None):
    rows = [(1, "K1", "books"), (2, "K2", "games"), (3, "K3", "tools")] + ([(4, "K1", extra)] if extra else [])
    return spark.createDataFrame(rows, "entry_id long, code string, name string")


@pytest.mark.parametrize("extra, counts", [(None, (3, 4, 4, 5)), ("comics", (5, 6, 6, 7))])
def test_four_join_row_counts(spark, prods, extra, counts):
    c = codes_frame(spark, extra)
    got = tuple(join(prods, c, "code", how).count() for how in ("inner", "left", "right", "full"))
    assert got == counts


@pytest.mark.parametrize("strategy", ["broadcast", "shuffle", "merge"])
def test_lookups_take_the_latest_entry_once(spark, prods, strategy):
    got = sorted(tuple(r) for r in lookup(prods, codes_frame(spark, "comics"), "code", "name", "entry_id", strategy=strategy).collect())
    assert got == [(1, 100, "K1", "comics"), (2, 200, "K1", "comics"), (3, 300, "K2", "games"), (4, 400, "K9", None)]


def test_lookup_latest_wins_by_order_not_value(spark, prods):
    got = {r.product_id: r.name for r in lookup(prods, codes_frame(spark, "atlases"), "code", "name", "entry_id").collect()}
    assert got[1] == "atlases" and got[2] == "atlases"


def test_four_joins_text_job(spark, tmp_path):
    pdir = write_files(tmp_path / "p", {"relation_a.txt": "1|100|K1\n2|200|K1\n3|300|K2\n4|400|K9\n"})
    cdir = write_files(tmp_path / "c", {"codes.txt": "K1|books\nK2|games\nK3|tools\n"})
    prefix = str(tmp_path / "out")
    products.run_four_joins(spark, pdir, cdir, prefix)
    counts = {s: spark.read.text(prefix + s).count() for s in ("_join", "_leftOuterJoin", "_rightOuterJoin", "_fullOuterJoin")}
    assert counts == {"_join": 3, "_leftOuterJoin": 4, "_rightOuterJoin": 4, "_fullOuterJoin": 5}
    assert "K9\t4|400|" in {r.value for r in spark.read.text(prefix + "_leftOuterJoin").collect()}


def test_lookup_text_job_routes_files_by_name(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"relation_a_products.txt": "1|100|K1\n4|400|K9\n", "names.txt": "K1|books\nK1|comics\n"})
    out = str(tmp_path / "out")
    products.run_lookup(spark, folder, out, "broadcast")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1\t100\tcomics", "4\t400\tnull"]
    products.run_lookup(spark, folder, out, "shuffle")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["1\t100\tcomics", "4\t400\t"]


def test_genre_counts(spark):
    lines = ["1::First (1995)::Comedy|Drama", "2::Second: Part Two (1996)::Drama", "3::Third (1997)::Action||Drama|Action"]
    got = {r.genre: r["count"] for r in movies.genre_counts(lines_frame(spark, lines)).collect()}
    assert got == {"Action": 2, "Comedy": 1, "Drama": 3}


TRIPS = ["B1,1/1/2015,10,100", "B1,01/08/2015,20,200", "B1,1/2/2015,5,50", "B2,1/4/2015,7,70"]


def test_weekday_totals(spark):
    got = sorted(tuple(r) for r in trips.trip_totals(lines_frame(spark, TRIPS)).collect())
    assert got == [("B1", "FRI", 50, 5), ("B1", "THR", 300, 30), ("B2", "SUN", 70, 7)]


def test_impossible_date_is_quarantined(spark):
    from batchloom.sources.records import parse_trips, rejects

    parsed = parse_trips(lines_frame(spark, TRIPS + ["B1,2/30/2015,1,1", "base,date,vehicles,trips"]))
    reasons = sorted(r.reason for r in rejects(parsed, with_reason=True).collect())
    assert reasons == ["date", "date"]
    assert trips.trip_totals(lines_frame(spark, TRIPS + ["B1,2/30/2015,1,1"])).count() == 3


VIDEOS = ["v1|u1|10|Music|60|100|4.5", "v2|u2|11|Film & Animation|61|200|4.0", "v3||12|Music|62|300|3.0",
          "v4|u4|13|Pets & Animals|63|400|5.0", "v5|u5|14|Film|64|500|5.0"]


def test_conflicting_ids(spark):
    lines = ["1|D1|100|a", "1|D2|200|b", "1|D1|100|c", "2|D1|300|d", "2|D1|300|d", "3|D1|x|e", "3|D1|5|e"]
    assert [(r.emp_id, r.records, r.salaries) for r in staff.conflicting_ids(lines_frame(spark, lines)).collect()] == [(1, 3, [100, 200])]


def cells(spark, triples):
    return spark.createDataFrame(triples, "row_id long, col_id long, value long")


A = [(0, 0, 1), (0, 1, 2), (1, 0, 3), (1, 1, 4)]
B = [(0, 0, 5), (0, 1, 6), (1, 0, 7), (1, 1, 8)]


def as_dict(df):
    return {(r.row_id, r.col_id): r.value for r in df.collect()}


def test_kmeans_fixture(spark):
    pts = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (3.0, 3.0), (5.0, 5.0), (5.0, 7.0)], "x double, y double")
    start = [(1.0, 1.0), (5.0, 5.0), (100.0, 100.0)]
    first = K.assign_clusters(pts, start, ["x", "y"]).where((F.col("x") == 3) & (F.col("y") == 3)).first()
    assert first.cluster == 0
    last = K.kmeans_rounds(pts, start, 3, ["x", "y"])[-1]
    assert last.sizes == [3, 2, 0]
    assert math.isclose(last.centers[0][0], 5 / 3) and math.isclose(last.centers[0][1], 7 / 3)
    assert last.centers[1] == (5.0, 6.0) and last.centers[2] == (100.0, 100.0)


def test_kmeans_one_call(spark):
    pts = spark.createDataFrame([(1.0, 1.0), (1.0, 3.0), (3.0, 3.0), (5.0, 5.0), (5.0, 7.0), (None, 1.0)], "x double, y double")
    got = K.kmeans(pts, ["x", "y"], centers=[(1.0, 1.0), (5.0, 5.0), (100.0, 100.0)]).orderBy("cluster").collect()
    assert [r["size"] for r in got] == [3, 2, 0]
    seeded = K.kmeans(pts, ["x", "y"], k=2, seed=5)
    assert seeded.agg(F.sum("size")).first()[0] == 5


def test_sort_by_typed_key_puts_2_before_10(spark):
    from batchloom.operators.ordering import sort_by_key

    df = cells(spark, [(10, 0, 1), (2, 0, 1), (1, 5, 1)])
    assert [r.row_id for r in sort_by_key(df, ["row_id", "col_id"]).collect()] == [1, 2, 10]
