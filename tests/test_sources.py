"""Readers and sinks over real text files."""

import pytest
from pyspark.sql import functions as F

from batchloom.operators.ordering import secondary_sort
from batchloom.sources import read_lines, read_lines_with_offsets, read_tagged, write_text
from batchloom.sources.records import read_records
from tests.conftest import lines_frame, write_files


def test_offsets_are_exact_across_many_small_splits(spark, tmp_path):
    lines = [("é" * (i % 7)) + f" line {i} \U0001F600" for i in range(3000)] + ["", "last"]
    text = "\n".join(lines) + "\n"
    folder = write_files(tmp_path / "big", {"a b+c.txt": text, "small.txt": "x\ny\n"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    # Small Arrow batches make a split continue over several batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = read_lines_with_offsets(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, []).append((r.line_offset, r.line))
    assert set(by_file) == {"a b+c.txt", "small.txt"}
    expected, offset = [], 0
    for line in lines:
        expected.append((offset, line))
        offset += len(line.encode("utf-8")) + 1
    assert sorted(by_file["a b+c.txt"]) == expected
    assert sorted(by_file["small.txt"]) == [(0, "x"), (2, "y")]


def test_read_lines_keeps_unusual_characters(spark, tmp_path):
    folder = write_files(tmp_path / "t", {"v.txt": "a\x0bb\fc d\rx\n\n"})
    got = [r.line for r in read_lines(spark, folder).collect()]
    assert sorted(got) == ["", "a\x0bb\fc d\rx"]


def test_read_tagged_routes_by_exact_name(spark, tmp_path):
    folder = write_files(tmp_path / "m", {"matrix_a": "0 0 1\n", "matrix_b": "0 0 2\n", "matrix_a.bak": "9 9 9\n"})
    rules = {"a": F.col("file_name") == "matrix_a", "b": F.col("file_name") == "matrix_b"}
    got = sorted((r.relation, r.line) for r in read_tagged(spark, folder, rules).collect())
    assert got == [("a", "0 0 1"), ("b", "0 0 2")]


def test_write_text_modes(spark, tmp_path):
    df = spark.createDataFrame([(0, 0, 6)], "row_id long, col_id long, value long")
    out = str(tmp_path / "o")
    write_text(df, out, ["row_id", "col_id"], "value")
    write_text(df, out, ["row_id", "col_id"], "value")  # replaces
    assert [r.value for r in spark.read.text(out).collect()] == ["0,0\t6"]
    with pytest.raises(Exception):
        write_text(df, out, "row_id", mode="errorifexists")


def test_read_records_collapsing_and_positional(spark):
    lines = lines_frame(spark, ["1||8000000|x", "2|D1|n/a|y", "3|D2", "4|D3|100|z|extra"])
    schema = [("emp_id", "bigint"), ("dept_id", "string"), ("salary", "bigint"), ("emp_info", "string")]
    collapsed = {r.line_offset: (r.emp_id, r.dept_id, r.salary, r.reject) for r in read_records(lines, "|", schema, collapse=True).collect()}
    assert collapsed[0] == (1, "8000000", None, "fields")
    positional = {r.line_offset: (r.emp_id, r.dept_id, r.salary, r.reject) for r in read_records(lines, "|", schema).collect()}
    assert positional[0] == (1, "", 8000000, None)
    assert [r.emp_id for r in read_records(lines, "|", schema, on_bad="drop").collect()] == [1, 4]
    with pytest.raises(Exception):
        read_records(lines, "|", schema, on_bad="fail").collect()


def test_secondary_sort_keeps_groups_together_in_order(spark):
    df = spark.createDataFrame([(g, v) for g in "abc" for v in range(20)], "g string, v int")
    parts = secondary_sort(df, ["g"], [F.desc("v")], partitions=4).rdd.glom().collect()
    seen = set()
    for rows in parts:
        groups = [r.g for r in rows]
        assert groups == sorted(groups)
        for g in set(groups):
            assert g not in seen
            values = [r.v for r in rows if r.g == g]
            assert values == sorted(values, reverse=True)
        seen |= set(groups)
