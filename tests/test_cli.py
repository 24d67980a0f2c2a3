"""The command-line jobs read text folders and write text results."""

import pytest

from batchloom.__main__ import main
from tests.conftest import write_files


def read(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


def test_word_count_refuses_existing_output(spark, tmp_path):
    src = write_files(tmp_path / "in", {"a.txt": "to be or\nnot to be\n"})
    out = str(tmp_path / "out")
    main(["word-count", src, out])
    assert read(spark, out) == ["be\t2", "not\t1", "or\t1", "to\t2"]
    with pytest.raises(Exception):
        main(["word-count", src, out])


def test_matrix_jobs(spark, tmp_path):
    src = write_files(tmp_path / "m", {"matrix_a": "0 0 1\n0 1 2\n1 0 3\n1 1 4\n", "matrix_b": "0 0 5\n0 1 6\n1 0 7\n1 1 8\n",
                                       "matrix_a.bak": "0 0 100\n"})
    main(["matrix-multiply", src, str(tmp_path / "mul")])
    assert read(spark, str(tmp_path / "mul")) == ["0,0\t19", "0,1\t22", "1,0\t43", "1,1\t50"]
    main(["matrix-add", src, str(tmp_path / "add")])
    assert read(spark, str(tmp_path / "add")) == ["0,0\t106", "0,1\t8", "1,0\t10", "1,1\t12"]


def test_pagerank_and_kmeans_jobs(spark, tmp_path):
    graph = write_files(tmp_path / "g", {"links.txt": "0 1 2\n1 2\n2 1 3\n3\n"})
    main(["pagerank", graph, str(tmp_path / "pr")])
    ranks = dict(line.split("\t") for line in read(spark, str(tmp_path / "pr")))
    assert abs(float(ranks["2"]) - 0.3946328125) < 1e-12
    pts = write_files(tmp_path / "p", {"pts.txt": "1 1\n1 3\n3 3\n5 5\n5 7\n9\n"})
    main(["kmeans", pts, str(tmp_path / "km")])
    assert len(read(spark, str(tmp_path / "km"))) == 8


def test_kmeans_from_data_points(spark, tmp_path):
    pts = write_files(tmp_path / "p", {"pts.txt": "1 1\n1 3\n1 1\n1 3\n"})
    main(["kmeans", pts, str(tmp_path / "two"), "--k", "2", "--rounds", "1", "--seed", "7"])
    assert sorted(line.split("\t")[1] for line in read(spark, str(tmp_path / "two"))) == ["1.0 1.0", "1.0 3.0"]
    main(["kmeans", pts, str(tmp_path / "one"), "--k", "1"])
    assert read(spark, str(tmp_path / "one")) == ["0\t1.0 2.0"]
    with pytest.raises(ValueError):
        main(["kmeans", pts, str(tmp_path / "none"), "--k", "0"])


def test_movie_and_video_rejects(spark, tmp_path):
    movies = write_files(tmp_path / "m", {"m.txt": "1::A::Drama|War\n2::B\n3::C::War\n"})
    main(["genre-count", movies, str(tmp_path / "genres")])
    assert read(spark, str(tmp_path / "genres")) == ["Drama\t1", "War\t2"]
    assert read(spark, str(tmp_path / "genres_quarantine")) == ["m.txt\t16\t2::B"]
    videos = write_files(tmp_path / "v", {"v.txt": "a|u|1|Music|9|9|4.5\nb|u|1|Music|9|9|high\nc|u\n"})
    main(["top-categories", videos, str(tmp_path / "top")])
    assert read(spark, str(tmp_path / "top")) == ["Music 4.5000"]
    assert read(spark, str(tmp_path / "top_quarantine")) == ["v.txt\t20\tb|u|1|Music|9|9|high", "v.txt\t41\tc|u"]


def test_staff_and_trip_jobs(spark, tmp_path):
    staff = write_files(tmp_path / "s", {"e.txt": "1|D1|3500000|alpha\n2|D1|n/a|beta\n3|D2|9000000|x\n"})
    main(["salary-selection", staff, str(tmp_path / "sel")])
    assert read(spark, str(tmp_path / "sel")) == ["1|3500000", "3|9000000"]
    assert read(spark, str(tmp_path / "sel") + "_quarantine") == ["e.txt\t19\t2|D1|n/a|beta"]
    main(["top-salaries", staff, str(tmp_path / "top"), "--k", "1"])
    assert read(spark, str(tmp_path / "top")) == ["3|D2|9000000|x"]
    tripsdir = write_files(tmp_path / "t", {"t.csv": "base,date,v,t\nB1,1/1/2015,10,100\n"})
    main(["weekday-trips", tripsdir, str(tmp_path / "wt")])
    assert read(spark, str(tmp_path / "wt")) == ["B1,THR\t100,10"]
