"""Distances over links, changes of ranks, and what is listed or written together. All rows are made up."""

import math

import pytest

from batchloom.__main__ import main
from batchloom.operators.pairs import listed_together, neighbour_counts
from batchloom.functions import tokens
from tests.conftest import write_files
from tests.test_cli import read

EDGES = "src long, dst long"


def hops(df):
    return {r["node"]: r["hops"] for r in df.collect()}


def test_listed_together_by_brute_force(spark):
    lists = {g: {(g * 7 + i * i) % 11 for i in range(g % 6)} | {99} for g in range(40)}
    rows = [(g, str(m)) for g, members in lists.items() for m in members] * 2
    best = listed_together(spark.createDataFrame(rows, "g long, m string"), "g", "m", 3)
    got = {(r["member"], r["position"]): (r["other"], r["lists"]) for r in best.collect()}
    names = {m for _, m in rows}
    expected = {}
    for m in names:
        shared = {o: sum(int(m) in s and int(o) in s for s in lists.values()) for o in names - {m}}
        ranked = sorted((-n, o) for o, n in shared.items() if n)[:3]
        expected |= {(m, i + 1): (o, -n) for i, (n, o) in enumerate(ranked)}
    assert got == expected
    # A member of every list is cut down to its best partners before rows are sent on.
    assert best._jdf.queryExecution().executedPlan().toString().count("WindowGroupLimit") >= 2


def test_neighbours_of_a_very_frequent_word(spark):
    lines = spark.createDataFrame([("a a a",), ("a b",), ("b",), ("",), ("A a,\ta a",)], "line string")
    found = {(r["word"], r["next_word"]): (r["count"], r["share"]) for r in neighbour_counts(lines, tokens("line")).collect()}
    assert found == {("a", "a"): (3, 0.75), ("a", "b"): (1, 0.25), ("A", "a,"): (1, 1.0), ("a,", "a"): (1, 1.0)}


def test_commands(spark, tmp_path):
    graph = write_files(tmp_path / "g", {"links.txt": "0 1 2\n1 2\n2 1 3\n3\n7 0\n"})
    main(["link-distance", graph, f"{tmp_path}/hops", "--start", "0"])
    assert read(spark, f"{tmp_path}/hops") == ["0\t0", "1\t1", "2\t1", "3\t2"]
    main(["pagerank", graph, f"{tmp_path}/ranks", "--rounds", "2", "--state", f"{tmp_path}/state"])
    assert [line.split("\t")[0] for line in read(spark, f"{tmp_path}/ranks")] == ["0", "1", "2", "3"]
    assert [line.split("\t")[0] for line in read(spark, f"{tmp_path}/ranks_changes")] == ["1", "2"]
    videos = write_files(tmp_path / "v", {"v.txt": "a|u|1|M|9|9|4.5|1|1|x|y|x||z\nb|u|1|M|9|9|bad|1|1|x|y\nb|u||||||||y\nc|u\n"})
    main(["also-listed", videos, f"{tmp_path}/also", "--k", "1"])
    assert read(spark, f"{tmp_path}/also") == ["x\ty\t2", "y\tx\t2", "z\tx\t1"]
    texts = write_files(tmp_path / "t", {"a.txt": "go go on\n", "b.txt": "go\n", "c.txt": "\n"})
    main(["word-pairs", texts, f"{tmp_path}/pairs"])
    assert read(spark, f"{tmp_path}/pairs") == ["go go\t1\t0.5", "go on\t1\t0.5"]
    main(["tfidf", texts, f"{tmp_path}/weights"])
    found = {tuple(line.split("\t")[:2]): float(line.split("\t")[2]) for line in read(spark, f"{tmp_path}/weights")}
    assert found == {("go", "a.txt"): pytest.approx(2 * math.log(1.5)), ("on", "a.txt"): pytest.approx(math.log(3)), ("go", "b.txt"): pytest.approx(math.log(1.5))}
