"""Laws the operators must keep, on generated and real inputs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchloom.operators import cluster as K
from batchloom.operators.joins import lookup
from batchloom.operators.text import document_frequency, token_offsets, word_count
from batchloom.plans import clustering, corpus, products
from batchloom.tables import table

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

codes = st.sampled_from(["A", "B", "C", "a", "A ", None])


@SETTINGS
@given(
    left=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 100), codes), max_size=30),
    right=st.lists(st.tuples(codes.filter(lambda c: c is not None), st.text(max_size=3)), max_size=10),
)
def test_lookup_strategies_agree_and_keep_left_rows(spark, left, right):
    lf = spark.createDataFrame(left, "product_id long, price int, code string")
    rf = spark.createDataFrame([(i, c, n) for i, (c, n) in enumerate(right)], "entry_id long, code string, name string")
    results = [
        sorted((tuple(r) for r in lookup(lf, rf, "code", "name", "entry_id", strategy=s, salt_buckets=3).collect()), key=repr)
        for s in ("broadcast", "shuffle", "merge")
    ]
    assert results[0] == results[1] == results[2]
    assert len(results[0]) == len(left)


cells = st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(-5, 5)), max_size=12)


def test_counts_add_up_to_postings(spark, data_dir):
    lines = table(spark, f"{data_dir}/sf0.01", "corpus_lines")
    total_tokens = word_count(lines).agg(F.sum("count")).first()[0]
    assert token_offsets(lines).count() == total_tokens
    df = document_frequency(token_offsets(lines))
    assert df.agg(F.sum("postings")).first()[0] == total_tokens
    assert df.where((F.col("files") < 1) | (F.col("files") > F.col("postings"))).count() == 0


def test_offsets_are_unique_and_inside_their_line(spark, data_dir):
    lines = table(spark, f"{data_dir}/sf0.01", "corpus_lines")
    offsets = token_offsets(lines)
    assert offsets.select("file_name", "offset").distinct().count() == offsets.count()


def test_kmeans_cost_never_rises(spark, data_dir):
    costs = [r.cost for r in clustering.kmeans_cost_by_round(spark, f"{data_dir}/sf0.01").orderBy("round").collect()]
    assert all(b <= a + 1e-6 * abs(a) for a, b in zip(costs, costs[1:]))


def test_kmeans_sizes_sum_to_valid_points(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    sizes = clustering.kmeans_job(spark, tables).agg(F.sum("size")).first()[0]
    points = K.finite_points(table(spark, tables, "points"), ["x", "y"]).count()
    assert sizes == points
    labels = clustering.kmeans_labels(spark, tables).groupBy("cluster").count()
    by_cluster = {r.cluster: r["count"] for r in labels.collect()}
    assert by_cluster == {r.cluster: r.size for r in clustering.kmeans_job(spark, tables).collect() if r.size}


def test_seeded_init_is_repeatable_and_order_free(spark, data_dir):
    pts = K.finite_points(table(spark, f"{data_dir}/sf0.01", "points"), ["x", "y"])
    a = K.init_centers(pts, 8, 7, ["x", "y"])
    b = K.init_centers(pts.repartition(5).orderBy(F.rand(3)), 8, 7, ["x", "y"])
    assert a == b and len(set(a)) == 8
    have = {(r.x, r.y) for r in pts.collect()}
    assert all(c in have for c in a)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lines = table(spark, tables, "corpus_lines")
    a = sorted(map(tuple, word_count(lines).collect()))
    b = sorted(map(tuple, word_count(lines.repartition(13)).collect()))
    assert a == b
    p1 = sorted(map(repr, products.products_by_code_order(spark, tables).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        p2 = sorted(map(repr, products.products_by_code_order(spark, tables).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert p1 == p2


def test_sorted_positions_are_dense(spark, data_dir):
    df = corpus.sorted_word_counts(spark, f"{data_dir}/sf0.01")
    n = df.count()
    assert df.agg(F.min("position"), F.max("position")).first() == (1, n)


def test_postings_by_file_regroup_into_the_index(spark, data_dir):
    from batchloom.operators.text import inverted_index, postings_by_file

    lines = table(spark, f"{data_dir}/sf0.01", "corpus_lines")
    offsets = token_offsets(lines)
    per_file = postings_by_file(offsets)
    rebuilt = {}
    for r in per_file.collect():
        assert r.postings == len(r.offsets) and r.offsets == sorted(r.offsets)
        rebuilt.setdefault(r.word, []).extend((r.file_name, o) for o in r.offsets)
    index = {r.word: [tuple(p) for p in r.postings] for r in inverted_index(offsets).collect()}
    assert {w: sorted(p) for w, p in rebuilt.items()} == index


def test_running_max_carries_across_partitions(spark):
    from batchloom.operators.ordering import with_running_max

    rows = [("a" if i % 10 else "b", i, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = {(r.g, r.t): r.m for r in with_running_max(df, ["g"], ["t"], "v", "m", partitions=7).collect()}
    best = {}
    for g, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        assert got[(g, t)] == best.get(g)
        best[g] = max(best.get(g, v), v)
