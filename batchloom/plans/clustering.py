"""Two-dimensional k-means and density clusters over the points table or text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.functions import tokens
from batchloom.operators import cluster as K
from batchloom.operators.density import dense_clusters
from batchloom.sources import read_lines, read_lines_with_offsets, read_points, write_lines, write_text
from batchloom.tables import table

COORDS = ["x", "y"]
ITERATIONS = 3
#: Numbers of clusters compared when looking for the right one.
LARGEST_K = 10
# The fixed starting centres, indexed 0-7.
START_CENTERS = [(-60.0, -60.0), (-60.0, 0.0), (-60.0, 60.0), (0.0, -60.0),
                 (0.0, 60.0), (60.0, -60.0), (60.0, 0.0), (60.0, 60.0)]
DEFAULT_SEED = 42
# Density clusters: how near is near, and how many points make a place dense.
RADIUS = 1.0005
MIN_POINTS = 5


def _points(spark: SparkSession, tables: str) -> DataFrame:
    return K.finite_points(table(spark, tables, "points"), COORDS)


def fit(points: DataFrame, centers=START_CENTERS, iterations: int = ITERATIONS) -> list[K.Round]:
    return K.kmeans_rounds(points, centers, iterations, COORDS)


def run_kmeans(
    spark: SparkSession, input_dir: str, output_dir: str, k: int | None = None, seed: int = DEFAULT_SEED, iterations: int = ITERATIONS
) -> None:
    """Cluster the ``x y`` points of ``input_dir``; write ``cluster TAB x y`` lines.

    With ``k`` the start is that many distinct data points chosen by ``seed``,
    otherwise the eight fixed centres.
    """
    if iterations < 1 or (k is not None and k < 1):
        raise ValueError("k-means needs at least one centre and one round")
    pts = read_points(read_lines(spark, input_dir)).select(
        F.get("features", 0).alias("x"), F.get("features", 1).alias("y")
    )
    pts = K.finite_points(pts, COORDS)
    start = START_CENTERS if k is None else K.init_centers(pts, k, seed, COORDS)
    last = fit(pts, start, iterations)[-1]
    frame = K.centers_frame(spark, last, COORDS)
    write_lines(frame, output_dir, F.concat(F.col("cluster").cast("string"), F.lit("\t"), F.col("x").cast("string"), F.lit(" "), F.col("y").cast("string")))


def kmeans_job(spark: SparkSession, tables: str) -> DataFrame:
    return K.centers_frame(spark, fit(_points(spark, tables))[-1], COORDS)


def kmeans_labels(spark: SparkSession, tables: str) -> DataFrame:
    points = _points(spark, tables)
    rounds = fit(points, START_CENTERS, ITERATIONS - 1)
    before_last = rounds[-1].centers if rounds else START_CENTERS
    return K.assign_clusters(points, before_last, COORDS).select("point_id", "cluster")


def kmeans_assign(spark: SparkSession, tables: str) -> DataFrame:
    return K.assign_clusters(_points(spark, tables), START_CENTERS, COORDS).select("point_id", "cluster", "distance")


def kmeans_update(spark: SparkSession, tables: str) -> DataFrame:
    return K.centers_frame(spark, fit(_points(spark, tables), START_CENTERS, 1)[-1], COORDS)


def kmeans_cost_by_round(spark: SparkSession, tables: str) -> DataFrame:
    points = _points(spark, tables)
    rounds = fit(points)
    costs = K.round_costs(points, START_CENTERS, rounds, COORDS)
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(costs)], "round int, cost double")


def point_center_distances(spark: SparkSession, tables: str) -> DataFrame:
    points = _points(spark, tables)
    options = F.array(*[
        F.struct(F.lit(i).alias("cluster"), K.distance_to(COORDS, c).alias("distance"))
        for i, c in enumerate(START_CENTERS)
    ])
    return points.select("point_id", F.explode(options).alias("d")).select("point_id", "d.cluster", "d.distance")


def parse_points(spark: SparkSession, tables: str) -> DataFrame:
    return _points(spark, tables).select("point_id", F.array("x", "y").alias("features"))


def kmeans_init_seeded(spark: SparkSession, tables: str, k: int = 8, seed: int = DEFAULT_SEED) -> DataFrame:
    centers = K.init_centers(_points(spark, tables), k, seed, COORDS)
    return spark.createDataFrame([(i, *c) for i, c in enumerate(centers)], "cluster int, x double, y double")


def kmeans_seeded_fit(spark: SparkSession, tables: str, k: int = 8, seed: int = DEFAULT_SEED,
                      iterations: int = ITERATIONS) -> DataFrame:
    points = _points(spark, tables)
    centers = K.init_centers(points, k, seed, COORDS)
    return K.centers_frame(spark, fit(points, centers, iterations)[-1], COORDS)


def costs_frame(points: DataFrame, order_by: str, largest: int, iterations: int) -> DataFrame:
    """``(k, cost)`` for 1 to ``largest`` clusters that start from the first distinct points."""
    costs = K.costs_by_k(points, K.first_points(points, largest, order_by, COORDS), iterations, COORDS)
    return points.sparkSession.createDataFrame([(k + 1, c) for k, c in enumerate(costs)], "k int, cost double")


def run_choose_k(spark: SparkSession, input_dir: str, output_dir: str, largest: int = LARGEST_K, iterations: int = ITERATIONS) -> None:
    """Write ``k TAB cost`` for every number of clusters up to ``largest``, from the ``x y`` points of a folder."""
    lines = read_lines_with_offsets(spark, input_dir).withColumn("place", F.struct("file_name", "line_offset"))
    pts = read_points(lines, keep=("place",)).select("place", F.get("features", 0).alias("x"), F.get("features", 1).alias("y"))
    frame = costs_frame(K.finite_points(pts, COORDS), "place", largest, iterations)
    write_lines(frame.orderBy("k").coalesce(1), output_dir, F.concat_ws("\t", "k", "cost"))


def kmeans_choose_k_job(spark: SparkSession, tables: str) -> DataFrame:
    return costs_frame(_points(spark, tables), "point_id", LARGEST_K, ITERATIONS)


def run_dense_clusters(spark: SparkSession, input_dir: str, output_dir: str, radius: float = RADIUS, min_points: int = MIN_POINTS) -> None:
    """Write ``point_id TAB cluster``, ``null`` for outliers, from ``point_id x y`` lines; others are skipped."""
    t = tokens("line")
    fields = [F.get(t, 0).try_cast("bigint").alias("point_id"), F.get(t, 1).try_cast("double").alias("x"), F.get(t, 2).try_cast("double").alias("y")]
    pts = K.finite_points(read_lines(spark, input_dir).select(*fields).where("point_id IS NOT NULL"), COORDS)
    write_text(dense_clusters(pts, radius, min_points), output_dir, "point_id", "cluster", null_text="null")


def dense_clusters_job(spark: SparkSession, tables: str) -> DataFrame:
    return dense_clusters(_points(spark, tables), RADIUS, MIN_POINTS)
