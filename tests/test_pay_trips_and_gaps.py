"""Medians, rolling weeks, posting gaps, costs by number of clusters and mixed line endings. All rows are made up."""

import io
import random
import statistics
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from batchloom.__main__ import main
from batchloom.operators.cluster import costs_by_k, first_points
from batchloom.operators.text import posting_gaps, tf_idf
from batchloom.plans.staff import department_pay
from batchloom.plans.trips import rolling_week
from batchloom.sources import read_mixed_lines
from batchloom.sources.ranges import lines_of_range
from tests.conftest import write_files
from tests.test_cli import read


def test_median_of_even_odd_and_large_departments(spark):
    draw = random.Random(1)
    pay = {"D1": [draw.randint(1, 50) for _ in range(3001)], "D2": [5, 1], "": [7], "D3": [2, 2, 9, 4], None: [1, 4, 4]}
    rows = [(d, s) for d, salaries in pay.items() for s in salaries]
    got = {r["dept_id"]: tuple(r)[1:] for r in department_pay(spark.createDataFrame(rows, "dept_id string, salary long")).collect()}
    assert got == {d: (len(s), sum(s), statistics.median(s), max(s)) for d, s in pay.items() if d is not None}


def test_rolling_week_over_gaps_and_month_ends(spark):
    draw = random.Random(2)
    days = [date(2015, 2, 20) + timedelta(draw.randint(0, 40)) for _ in range(30)]
    rows = [("B1", d, draw.randint(-5, 100)) for d in days] + [("b1", days[0], 2_000_000_000)] * 2
    got = {(r["base"], r["trip_date"]): (r["trips"], r["week_trips"]) for r in rolling_week(spark.createDataFrame(rows, "base string, trip_date date, trips int")).collect()}

    def total(base, first, last):
        return sum(n for b, d, n in rows if b == base and first <= d <= last)

    assert got == {(b, d): (total(b, d, d), total(b, d - timedelta(6), d)) for b, d, _ in rows}


def test_gaps_of_postings(spark):
    offsets = [("go", "a", o) for o in (3, 3, 4, 8, 2000)] + [("on", "a", 9), ("go", "b", 1)]
    found = {(r["word"], r["file_name"]): (r["postings"], r["first_offset"], [tuple(g) for g in r["gaps_by_bits"]])
             for r in posting_gaps(spark.createDataFrame(offsets, "word string, file_name string, offset long").repartition(5)).collect()}
    assert found == {("go", "a"): (5, 3, [(0, 1), (1, 1), (3, 1), (11, 1)]), ("on", "a"): (1, 9, []), ("go", "b"): (1, 1, [])}


def test_a_word_in_every_file_weighs_nothing(spark):
    counts = spark.createDataFrame([("a", "go", 5), ("b", "go", 1)], "file_name string, word string, count long")
    assert [r["tfidf"] for r in tf_idf(counts, 2).collect()] == [0.0, 0.0]


def plain_cost(points, k, rounds):
    centers = list(dict.fromkeys(points))[:k]
    for _ in range(rounds):
        to = [min(range(k), key=lambda i: ((x - centers[i][0]) ** 2 + (y - centers[i][1]) ** 2, i)) for x, y in points]
        own = [[p for p, t in zip(points, to) if t == i] for i in range(k)]
        centers = [(sum(x for x, _ in c) / len(c), sum(y for _, y in c) / len(c)) if c else centers[i] for i, c in enumerate(own)]
    return sum((x - centers[t][0]) ** 2 + (y - centers[t][1]) ** 2 for (x, y), t in zip(points, to))


def test_costs_by_number_of_clusters(spark):
    draw = random.Random(3)
    points = [(draw.choice([0, 5000]) + draw.randint(0, 9) / 4, draw.randint(0, 9) / 4) for _ in range(200)]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, x double, y double").repartition(4)
    start = first_points(frame, 5, "id", ["x", "y"])
    assert start == list(dict.fromkeys(points))[:5]
    assert costs_by_k(frame, start, 3, ["x", "y"]) == pytest.approx([plain_cost(points, k, 3) for k in range(1, 6)], rel=1e-9)
    assert len(first_points(frame.limit(1), 5, "id", ["x", "y"])) == 1
    assert costs_by_k(frame, [], 3, ["x", "y"]) == []


@pytest.mark.parametrize("seed", range(40))
def test_every_range_finds_its_own_lines(seed):
    draw = random.Random(seed)
    data = "".join(draw.choices(["\n", "\r\n", "\r", "a", "bc", " ", "\x0b"], k=draw.randint(0, 40))).encode()
    whole = data.splitlines(keepends=True)
    offsets = [sum(map(len, whole[:i])) for i in range(len(whole))]
    for size in (1, 2, 3, 7, 1000):
        found = []
        for start in range(0, len(data), size):
            for offset, lines in lines_of_range(io.BytesIO(data), start, min(start + size, len(data)), block_bytes=draw.randint(1, 5)):
                for line in lines:
                    found.append((offset, line))
                    offset += len(line)
        assert found == list(zip(offsets, whole, strict=True))


def test_files_of_each_line_ending(spark, tmp_path):
    folder = write_files(tmp_path / "in put", {"a+b.txt": "one\r\rtwo\r", "c d.txt": "x\r\ny\x85\nz", "empty": "", "long": "w" * 3_000_000 + "\r\nend"})
    for range_bytes in (300_000, 1 << 27):
        got = sorted((r["file_name"], r["line_offset"], r["line"]) for r in read_mixed_lines(spark, folder, range_bytes).collect())
        assert got == [
            ("a+b.txt", 0, "one"), ("a+b.txt", 4, ""), ("a+b.txt", 5, "two"), ("c d.txt", 0, "x"), ("c d.txt", 3, "y\x85"), ("c d.txt", 7, "z"),
            ("long", 0, "w" * 3_000_000), ("long", 3_000_002, "end"),
        ]


def test_commands(spark, tmp_path):
    staff = write_files(tmp_path / "s", {"e.txt": "1|D1|10|a\n2|D1|n/a|b\n3|D1|5|x\n4|D2|7|x\n5|D2\n"})
    main(["department-pay", staff, f"{tmp_path}/pay"])
    assert read(spark, f"{tmp_path}/pay") == ["D1|2|15|7.5|10", "D2|1|7|7.0|7"]
    assert read(spark, f"{tmp_path}/pay_quarantine") == ["e.txt\t10\t2|D1|n/a|b"]
    trips = write_files(tmp_path / "t", {"t.csv": "base,date,v,t\nB1,1/1/2015,10,100\nB1,1/7/2015,1,5\nB1,1/8/2015,1,1\n"})
    main(["rolling-week", trips, f"{tmp_path}/week"])
    assert read(spark, f"{tmp_path}/week") == ["B1,2015-01-01\t100,100", "B1,2015-01-07\t5,105", "B1,2015-01-08\t1,6"]
    assert len(read(spark, f"{tmp_path}/week_quarantine")) == 1
    points = write_files(tmp_path / "p", {"p.txt": "0 0\n0 0\n2 0\n"})
    main(["choose-k", points, f"{tmp_path}/costs", "--k", "4", "--rounds", "2"])
    assert [line.split("\t")[0] for line in read(spark, f"{tmp_path}/costs")] == ["1", "2"]
