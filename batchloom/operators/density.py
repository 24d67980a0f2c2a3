"""Clusters of points in the plane by density (DBSCAN).

Points at equal coordinates are one *spot* with a number of points. Spots lie in square
cells so small that all spots of a cell are near each other. A cell with enough points
therefore holds core points only, and any other cell has few spots, whose neighbours can be
counted pair by pair. All core points of a cell share a cluster, so clusters are the
connected groups of cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.operators.graph import connected_groups
from batchloom.session import stored

#: Side of a cell as a part of the radius; its diagonal is a little shorter than the radius.
CELL_SIDE = 0.7071
#: Cells so far away in each direction can hold spots within the radius.
REACH = 2
#: A pair of parts is compared spot by spot if that takes no more comparisons.
DIRECT_COMPARISONS = 4096
#: Parts of cells halve their sides twice at each level; spots that still share one are compared directly.
FINEST_LEVEL = 12


def dense_clusters(points: DataFrame, radius: float, min_points: int) -> DataFrame:
    """``(point_id, core, cluster)`` for every row of ``points(point_id, x, y)``; coordinates must be finite.

    Points are near each other at a distance of at most ``radius``. A core point has at least
    ``min_points`` near it, itself included. ``cluster`` is the smallest id of the core points that
    are joined by a chain of near ones; another point takes the smallest cluster near it,
    or NULL. Right for coordinates up to 10**9 times the radius.
    """
    if not radius > 0 or min_points < 1:
        raise ValueError("radius and min_points must be positive")
    side = radius * CELL_SIDE
    grouped = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("points"), F.min("point_id").alias("first_id"))
    spots = stored(grouped.select("*", _grid("x", side).alias("cx"), _grid("y", side).alias("cy")), "spots")
    full = stored(spots.groupBy("cx", "cy").agg(F.sum("points").alias("__all")).where(F.col("__all") >= min_points), "full-cells")
    sparse = spots.join(full, ["cx", "cy"], "left_anti")
    counted = _near(sparse, spots, radius).groupBy("x", "y").agg(F.sum("other.points").alias("__near"))
    crowded = sparse.join(counted.where(F.col("__near") >= min_points), ["x", "y"], "left_semi")
    core = stored(spots.join(full, ["cx", "cy"], "left_semi").unionByName(crowded), "core-spots")

    cells = stored(core.groupBy("cx", "cy").agg(F.min("first_id").alias("first_id")), "core-cells")
    # The id alone would do, but for tables that repeat it.
    node = cells.select("cx", "cy", F.struct("first_id", "cx", "cy").alias("node"))
    links = near_cells(core, radius)
    ends = links.join(node.toDF("ax", "ay", "src"), ["ax", "ay"]).join(node.toDF("bx", "by", "dst"), ["bx", "by"]).select("src", "dst")
    groups = connected_groups(ends.unionByName(node.select(F.col("node").alias("src")), allowMissingColumns=True))
    clusters = stored(groups.select("node.cx", "node.cy", F.col("group_id.first_id").alias("cluster")), "cell-clusters")

    core = core.join(clusters, ["cx", "cy"])
    others = sparse.join(crowded.select("x", "y"), ["x", "y"], "left_anti")
    borders = _near(others, core, radius).groupBy("x", "y").agg(F.min("other.cluster").alias("cluster"))
    found = core.select("x", "y", F.lit(True).alias("core"), "cluster").unionByName(
        others.join(borders, ["x", "y"], "left").select("x", "y", F.lit(False).alias("core"), "cluster")
    )
    return points.join(stored(found, "spot-clusters"), ["x", "y"]).select("point_id", "core", "cluster")


def near_cells(core: DataFrame, radius: float) -> DataFrame:
    """``(ax, ay, bx, by)``: pairs of different cells that hold spots of ``core(x, y, cx, cy)`` near each other.

    Cells are first compared by one spot of each and by the boxes around their spots. Where that
    decides nothing, sixteen parts of each are compared in the same way, and so on, until
    few enough spots are left in each pair of parts to compare them all.
    """
    side = radius * CELL_SIDE
    half = [(dx, dy) for dx in range(REACH + 1) for dy in range(-REACH, REACH + 1) if (dx, dy) > (0, 0)]
    whole = stored(_parts(core, F.struct("cx", "cy"), F.lit(0)), "cell-parts")
    first = _shifted(whole.select(F.struct("*").alias("a"), F.col("within.cx").alias("cx"), F.col("within.cy").alias("cy")), half)
    second = whole.select(F.struct("*").alias("b"), F.col("within.cx").alias("ox"), F.col("within.cy").alias("oy"))
    pairs = stored(_compared(first.join(second, ["ox", "oy"]), radius), "part-pairs")
    cell_pair = ["ax", "ay", "bx", "by"]
    found, level = None, 0
    while True:
        linked = pairs.where("near").select(*cell_pair).distinct()
        found = linked if found is None else found.unionByName(linked)
        open_pairs = stored(pairs.where("NOT near").join(linked, cell_pair, "left_anti"), "open-pairs")
        most = open_pairs.agg(F.max(F.col("a.spots") * F.col("b.spots"))).first()[0]
        if most is None:
            return found
        scale = 4.0**level
        parent = F.struct("cx", "cy", _grid("x", side, scale).alias("px"), _grid("y", side, scale).alias("py"))
        single = most <= DIRECT_COMPARISONS or level == FINEST_LEVEL
        level += 1
        finer = F.struct("x", "y") if single else F.struct(_grid("x", side, 4.0**level), _grid("y", side, 4.0**level))
        parts = stored(_parts(core, parent, finer), "cell-parts")
        a_in, b_in = (_parent_of(s, side, scale) for s in "ab")
        split = open_pairs.select(a_in.alias("a_in"), b_in.alias("b_in"))
        split = split.join(parts.select(F.col("within").alias("a_in"), F.struct("*").alias("a")), "a_in")
        split = split.join(parts.select(F.col("within").alias("b_in"), F.struct("*").alias("b")), "b_in")
        pairs = stored(_compared(split, radius), "part-pairs")


def _grid(coordinate: str, side: float, scale: float = 1.0) -> Column:
    return F.floor(F.col(coordinate) / F.lit(side) * F.lit(scale))


def _parent_of(part: str, side: float, scale: float) -> Column:
    """The key of a part itself, as its own parts name it."""
    x, y = f"{part}.one.x", f"{part}.one.y"
    return F.struct(F.col(f"{part}.within.cx").alias("cx"), F.col(f"{part}.within.cy").alias("cy"), _grid(x, side, scale).alias("px"), _grid(y, side, scale).alias("py"))


def _parts(core: DataFrame, within: Column, part: Column) -> DataFrame:
    """For every part ``within`` a cell or larger part: its number of spots, one of them and the box around all."""
    box = [f("x").alias(f"{n}_x") for n, f in (("low", F.min), ("high", F.max))] + [f("y").alias(f"{n}_y") for n, f in (("low", F.min), ("high", F.max))]
    parts = core.groupBy(within.alias("within"), part.alias("part")).agg(F.count(F.lit(1)).alias("spots"), F.min(F.struct("x", "y")).alias("one"), *box)
    return parts.drop("part")


def _compared(pairs: DataFrame, radius: float) -> DataFrame:
    """Pairs of parts whose boxes are near each other; ``near`` if the one spot of each is as well."""
    gap = [F.greatest(F.lit(0.0), F.col(f"a.low_{c}") - F.col(f"b.high_{c}"), F.col(f"b.low_{c}") - F.col(f"a.high_{c}")) for c in "xy"]
    apart = [F.col(f"a.one.{c}") - F.col(f"b.one.{c}") for c in "xy"]
    cells = [F.col(f"{s}.within.c{c}").alias(f"{s}{c}") for s in "ab" for c in "xy"]
    return pairs.where(_within(gap, radius)).select(*cells, "a", "b", _within(apart, radius).alias("near"))


def _within(difference: list[Column], radius: float) -> Column:
    dx, dy = difference
    return dx * dx + dy * dy <= F.lit(radius * radius)


def _shifted(df: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Every row once for each step, with the cell ``(ox, oy)`` that lies so far from its own."""
    step = F.explode(F.array(*[F.struct(F.lit(dx).alias("x"), F.lit(dy).alias("y")) for dx, dy in steps])).alias("__step")
    return df.select("*", step).select("*", (F.col("cx") + F.col("__step.x")).alias("ox"), (F.col("cy") + F.col("__step.y")).alias("oy")).drop("__step")


def _near(some: DataFrame, spots: DataFrame, radius: float) -> DataFrame:
    """Every row of ``some`` with each row of ``spots`` near it as ``other``."""
    around = [(dx, dy) for dx in range(-REACH, REACH + 1) for dy in range(-REACH, REACH + 1)]
    others = spots.select(F.col("cx").alias("ox"), F.col("cy").alias("oy"), F.struct(*spots.columns).alias("other"))
    return _shifted(some, around).join(others, ["ox", "oy"]).where(_within([F.col(c) - F.col(f"other.{c}") for c in "xy"], radius))
