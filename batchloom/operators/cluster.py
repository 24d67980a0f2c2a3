"""Lloyd's k-means with a fixed number of rounds.

Points are rows with coordinate columns; centres are ``k`` coordinate
tuples. Assignment is a column expression over the centres as literals, so
it runs next to the scan with no shuffle; the update is one grouped mean per
cluster, aggregated partially in every task, and only ``k`` rows come back
to the driver per round.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centers = list[tuple[float, ...]]


def finite_points(points: DataFrame, coords: list[str]) -> DataFrame:
    """Rows whose coordinates are all present and finite."""
    cond = None
    for c in coords:
        ok = F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != float("inf"))
        cond = ok if cond is None else cond & ok
    return points.where(cond)


def squared_distance_to(coords: list[str], center: tuple[float, ...]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(coords, center)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def distance_to(coords: list[str], center: tuple[float, ...]) -> Column:
    """Euclidean distance from the row's point to one centre."""
    return F.sqrt(squared_distance_to(coords, center))


def distances_to(coords: list[str], centers: Centers) -> Column:
    """Array of the Euclidean distances from the row's point to every centre."""
    return F.array(*[distance_to(coords, c) for c in centers])


def nearest_in(distances: Column) -> Column:
    """0-based index of the smallest distance; the lowest index wins a tie."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def assign_clusters(points: DataFrame, centers: Centers, coords: list[str], out: str = "cluster") -> DataFrame:
    """Add ``out`` (nearest centre index, ties to the lowest) and ``distance`` to it."""
    staged = points.withColumn("__d", distances_to(coords, centers))
    return staged.withColumn(out, nearest_in(F.col("__d"))).withColumn(
        "distance", F.array_min("__d")
    ).drop("__d")


@dataclass
class Round:
    centers: Centers
    sizes: list[int]


def update_centers(assigned: DataFrame, previous: Centers, coords: list[str], cluster: str = "cluster") -> Round:
    """Mean of each cluster's points; an empty cluster keeps its centre with size 0."""
    aggs = [F.avg(c).alias(c) for c in coords] + [F.count(F.lit(1)).alias("__size")]
    rows = assigned.groupBy(cluster).agg(*aggs).collect()  # at most k rows
    found = {r[cluster]: r for r in rows}
    centers, sizes = [], []
    for i, old in enumerate(previous):
        r = found.get(i)
        centers.append(tuple(float(r[c]) for c in coords) if r else tuple(old))
        sizes.append(int(r["__size"]) if r else 0)
    return Round(centers, sizes)


def kmeans_rounds(points: DataFrame, centers: Centers, iterations: int, coords: list[str]) -> list[Round]:
    """The centres and sizes after each of ``iterations`` rounds (no convergence test)."""
    rounds = []
    current = [tuple(c) for c in centers]
    for _ in range(iterations):
        result = update_centers(assign_clusters(points, current, coords), current, coords)
        rounds.append(result)
        current = result.centers
    return rounds


def round_costs(points: DataFrame, start: Centers, rounds: list[Round], coords: list[str]) -> list[float]:
    """Per round, the sum of squared distances to the updated centre of each point's cluster.

    Round r's assignment uses the centres left by round r-1; its cost uses
    the centres round r produced. All rounds are costed in one pass.
    """
    before = [start] + [r.centers for r in rounds[:-1]]
    staged = points
    for i, prev in enumerate(before):
        staged = staged.withColumn(f"__a{i}", nearest_in(distances_to(coords, prev)))
    exprs = []
    for i, rnd in enumerate(rounds):
        updated = F.array(*[squared_distance_to(coords, c) for c in rnd.centers])
        exprs.append(F.sum(F.get(updated, F.col(f"__a{i}"))).alias(f"cost{i}"))
    row = staged.agg(*exprs).collect()[0]  # one row
    return [float(row[f"cost{i}"] or 0.0) for i in range(len(rounds))]


def init_centers(points: DataFrame, k: int, seed: int, coords: list[str]) -> Centers:
    """``k`` distinct data points chosen by a seeded hash of their coordinates.

    The choice depends only on the data and the seed, not on row order or
    partitioning. Distinct coordinates are found by a grouped aggregate, and
    the ``k`` smallest hashes by a top-k, so at most ``k`` rows per task are
    merged.
    """
    distinct = points.select(*coords).distinct()
    h = F.xxhash64(*[F.col(c) for c in coords], F.lit(seed))
    chosen = distinct.orderBy(h, *coords).limit(k).collect()  # k rows, in hash order
    return [tuple(float(r[c]) for c in coords) for r in chosen]


def centers_frame(spark, rnd: Round, coords: list[str]) -> DataFrame:
    """The centres of a round as ``(cluster, *coords, size)``."""
    rows = [(i, *c, s) for i, (c, s) in enumerate(zip(rnd.centers, rnd.sizes))]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in coords) + ", size bigint"
    return spark.createDataFrame(rows, schema)


def kmeans(
    points: DataFrame,
    coords: list[str],
    k: int | None = None,
    iterations: int = 3,
    centers: Centers | None = None,
    seed: int = 42,
) -> DataFrame:
    """Lloyd's k-means: ``(cluster, *coords, size)`` after ``iterations`` rounds.

    Starts from ``centers`` when given, otherwise from ``k`` seeded distinct
    data points. Points with a missing or non-finite coordinate are skipped.
    """
    valid = finite_points(points, coords)
    start = [tuple(c) for c in centers] if centers else init_centers(valid, k or 2, seed, coords)
    rounds = kmeans_rounds(valid, start, iterations, coords)
    last = rounds[-1] if rounds else Round(start, [0] * len(start))
    return centers_frame(points.sparkSession, last, coords)


def first_points(points: DataFrame, k: int, order_by: str, coords: list[str]) -> Centers:
    """The first ``k`` distinct points in ascending ``order_by``; fewer if there are fewer."""
    firsts = points.groupBy(*coords).agg(F.min(order_by).alias("__first")).orderBy("__first").limit(k)
    return [tuple(float(r[c]) for c in coords) for r in firsts.collect()]


def costs_by_k(points: DataFrame, start: Centers, iterations: int, coords: list[str]) -> list[float]:
    """Remaining cost of clustering into 1, 2, ... ``len(start)`` clusters, each from the first centres of ``start``.

    All models are fitted side by side, so every round scans the points once. The
    cost is the sum of squared distances to the centres that the last round has
    made. It comes from the same scan: moving a centre to the mean of its points
    lowers their sum of squares by their number times the squared step.
    """
    if iterations < 1:
        raise ValueError("iterations must be positive")
    models, costs = [start[: k + 1] for k in range(len(start))], [0.0] * len(start)
    for _ in range(iterations if start else 0):
        nearest = [F.array(*[F.struct(squared_distance_to(coords, c).alias("cost"), F.lit(i).alias("cluster")) for i, c in enumerate(centers)]) for centers in models]
        found = F.array(*[F.struct(F.lit(k).alias("model"), F.array_min(options).alias("to")) for k, options in enumerate(nearest)])
        sums = [F.sum(c).alias(c) for c in coords] + [F.sum("__m.to.cost").alias("cost"), F.count(F.lit(1)).alias("size")]
        rows = points.select(*coords, F.explode(found).alias("__m")).groupBy("__m.model", "__m.to.cluster").agg(*sums).collect()
        models, costs = [list(centers) for centers in models], [0.0] * len(start)
        for r in rows:  # one row per model and cluster
            old, new = models[r["model"]][r["cluster"]], tuple(r[c] / r["size"] for c in coords)
            models[r["model"]][r["cluster"]] = new
            costs[r["model"]] += r["cost"] - r["size"] * sum((a - b) ** 2 for a, b in zip(new, old))
    return costs
