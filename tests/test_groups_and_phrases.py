"""Connected groups, density clusters, phrases, codes without a name and most viewed videos. All rows are made up."""

import random

import pytest

from batchloom.__main__ import main
from batchloom.operators import density
from batchloom.operators.density import dense_clusters
from batchloom.operators.phrases import find_phrases
from batchloom.plans.products import unmatched_codes
from tests.conftest import lines_frame, write_files
from tests.test_cli import read


def smallest_reachable(nodes, links):
    """Node to the smallest node of its group, by merging labels until nothing changes."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def clusters_by_brute_force(points, radius, min_points):
    def near(a, b):
        return (a[1] - b[1]) ** 2 + (a[2] - b[2]) ** 2 <= radius**2

    core = [p for p in points if sum(near(p, q) for q in points) >= min_points]
    label = smallest_reachable([p[0] for p in core], [(p[0], q[0]) for p in core for q in core if near(p, q)])
    ids = {p[0] for p in core}
    return {p[0]: (p[0] in ids, label[p[0]] if p[0] in ids else min((label[q[0]] for q in core if near(p, q)), default=None)) for p in points}


@pytest.mark.parametrize("direct", [density.DIRECT_COMPARISONS, 1])
def test_density_clusters_by_brute_force(spark, monkeypatch, direct):
    monkeypatch.setattr(density, "DIRECT_COMPARISONS", direct)
    rng = random.Random(direct)
    places = [(rng.gauss(cx, 0.5), rng.gauss(0, 0.5)) for cx in (-4, -1, 2) for _ in range(60)]
    places += [(rng.uniform(-9, 9), rng.uniform(-9, 9)) for _ in range(80)] + [(7.5, 7.5)] * 9 + [(0.0, 8.0), (-0.0, 8.0)]
    # Two dense rows that face each other just beyond the radius.
    places += [(20 + i / 40, y) for i in range(20) for y in (0.0, 0.61)]
    points = [(i, x, y) for i, (x, y) in enumerate(rng.sample(places, len(places)))]
    rows = dense_clusters(spark.createDataFrame(points, "point_id long, x double, y double"), 0.6, 5).collect()
    assert {r["point_id"]: (r["core"], r["cluster"]) for r in rows} == clusters_by_brute_force(points, 0.6, 5)


def test_density_clusters_of_no_points(spark):
    none = spark.createDataFrame([], "point_id long, x double, y double")
    assert dense_clusters(none, 1.0, 3).count() == 0
    with pytest.raises(ValueError):
        dense_clusters(none, 0.0, 3)


def test_phrases_overlap_and_ignore_separators(spark):
    lines = lines_frame(spark, ["a a\ta", "", "b  a a.", "A a", "x y z x y"])
    phrases = spark.createDataFrame([("a a",), (" a   a ",), ("x",), ("y z x y",), ("",), (None,), ("a a a a",)], "phrase string")
    found = sorted((r["phrase"], r["line_offset"], r["position"]) for r in find_phrases(lines, phrases).collect())
    assert found == [("a a", 0, 0), ("a a", 0, 1), ("x", 19, 0), ("x", 19, 3), ("y z x y", 19, 1)]
    assert find_phrases(lines, phrases.limit(0)).count() == 0


def test_unmatched_codes(spark):
    products = spark.createDataFrame([("k1",), ("k1",), (" K1",), ("K1",), ("É",), (None,), ("named",)], "code string")
    codes = spark.createDataFrame([("K1 ", "x"), ("K1", "x"), ("K1", "y"), ("é", "x"), ("named", None)], "code string, name string")
    found = {r["code"]: (r["products"], r["candidates"]) for r in unmatched_codes(products, codes).collect()}
    assert found == {"k1": (2, ["K1", "K1 "]), " K1": (1, ["K1", "K1 "]), "É": (1, []), None: (1, [])}


def test_commands(spark, tmp_path):
    graph = write_files(tmp_path / "g", {"links.txt": "4 3\n3 3\n1\n\n9 4 7\n"})
    main(["link-groups", graph, f"{tmp_path}/groups"])
    assert read(spark, f"{tmp_path}/groups") == ["1\t1", "3\t3", "4\t3", "7\t3", "9\t3"]
    videos = write_files(tmp_path / "v", {"v.txt": "a|u|1|M & N|9|5\nb|u|1|M |9|7\na|u|1|M &|9|6\nc|u|1|M|9|many\n"})
    main(["most-viewed", videos, f"{tmp_path}/most", "--k", "1"])
    assert read(spark, f"{tmp_path}/most") == ["M\tb\t7", "N\ta\t5"]
    assert read(spark, f"{tmp_path}/most_quarantine") == ["v.txt\t43\tc|u|1|M|9|many"]
    points = write_files(tmp_path / "p", {"p.txt": "3 0 0\n5 0 1\n8 9 9\nbad\n"})
    main(["dense-clusters", points, f"{tmp_path}/dense", "--radius", "1", "--min-points", "2"])
    assert read(spark, f"{tmp_path}/dense") == ["3\t3", "5\t3", "8\tnull"]
    products = write_files(tmp_path / "a", {"a.txt": "1|10|k1\n2|10|K1\n"})
    codes = write_files(tmp_path / "b", {"b.txt": "K1|name\nK1 |other\n"})
    main(["unmatched-codes", products, codes, f"{tmp_path}/codes"])
    assert read(spark, f"{tmp_path}/codes") == ["k1\t1\tK1|K1 "]
    phrases = write_files(tmp_path / "f", {"f.txt": "go on\n"})
    texts = write_files(tmp_path / "t", {"t.txt": "go\ngo  on\n"})
    main(["phrase-search", texts, phrases, f"{tmp_path}/places"])
    assert read(spark, f"{tmp_path}/places") == ["go on\tt.txt\t3\t0"]
