"""Node ranks over adjacency lines with the damped rank recurrence, distances between nodes, and connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.functions import tokens
from batchloom.operators.graph import connected_groups, edges_from_lists, link_distances, pagerank, rank_changes, pagerank_step as one_round
from batchloom.operators.ordering import top_k
from batchloom.session import scratch_path, stored
from batchloom.sources import read_adjacency, read_lines, write_text
from batchloom.tables import table

ITERATIONS = 3
DAMPING = 0.85


def run_pagerank(spark: SparkSession, input_dir: str, output_dir: str, iterations: int = ITERATIONS, state_dir: str | None = None) -> None:
    """Rank the nodes of ``src t1 t2 ...`` adjacency files; write ``node TAB rank`` lines.

    With ``state_dir`` a run that was stopped goes on after its last finished round, and
    ``<output>_changes`` gets a ``round TAB change TAB sum of ranks`` line for each round.
    """
    edges = read_adjacency(read_lines(spark, input_dir))
    if state_dir is None:
        write_text(pagerank(edges, iterations, DAMPING), output_dir, "node", "rank")
        return
    ranks, changes = rank_changes(edges, iterations, DAMPING, state_dir)
    write_text(ranks, output_dir, "node", "rank")
    write_text(changes.orderBy("round").coalesce(1), output_dir + "_changes", "round", F.concat_ws("\t", "change", "rank_sum"))


def _edges(spark: SparkSession, tables: str) -> DataFrame:
    return edges_from_lists(table(spark, tables, "link_lines"))


def parse_adjacency_edges(spark: SparkSession, tables: str) -> DataFrame:
    return _edges(spark, tables)


def pagerank_job(spark: SparkSession, tables: str) -> DataFrame:
    return pagerank(_edges(spark, tables), ITERATIONS, DAMPING)


def pagerank_step(spark: SparkSession, tables: str) -> DataFrame:
    return one_round(_edges(spark, tables), DAMPING)


def pagerank_30_rounds(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Thirty rounds; a run with the ``state_dir`` of one that was stopped resumes it."""
    return pagerank(_edges(spark, tables), 30, DAMPING, state_dir=state_dir or scratch_path(spark, "rank-rounds"))


def pagerank_convergence_job(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """How much the ranks still change in each of thirty rounds."""
    return rank_changes(_edges(spark, tables), 30, DAMPING, state_dir)[1]


def top_ranked_nodes(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    ranks = pagerank(_edges(spark, tables), ITERATIONS, DAMPING)
    best = top_k(ranks, [F.desc("rank"), F.asc("node")], k, out="rank_pos")
    return best.select("rank_pos", "node", "rank")


def run_link_distances(spark: SparkSession, input_dir: str, output_dir: str, start: int) -> None:
    """Write ``node TAB hops`` for every node that can be reached from ``start``; replaces the output."""
    edges = read_adjacency(read_lines(spark, input_dir))
    write_text(link_distances(edges, start), output_dir, "node", "hops")


def link_distance_job(spark: SparkSession, tables: str) -> DataFrame:
    """Distances from the smallest node that links to another one."""
    edges = _edges(spark, tables)
    return link_distances(edges, edges.where("src <> dst").agg(F.min("src")).first()[0])


def link_groups(adjacency: DataFrame) -> DataFrame:
    """``(node, group_id, group_nodes)`` for every node in ``(src, targets)``, with or without links."""
    groups = stored(connected_groups(adjacency.select("src", F.explode_outer("targets").alias("dst"))), "link-groups")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_nodes"))
    return groups.join(stored(sizes, "group-sizes"), "group_id").select("node", "group_id", "group_nodes")


def run_link_groups(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``node TAB group_id`` for every node of ``src t1 t2 ...`` files; replaces the output."""
    ids = F.transform(tokens("line"), lambda t: t.cast("bigint"))
    lines = read_lines(spark, input_dir).select(ids.alias("ids")).where(F.size("ids") > 0)
    adjacency = lines.select(F.get("ids", 0).alias("src"), F.slice("ids", F.lit(2), F.size("ids")).alias("targets"))
    write_text(connected_groups(adjacency.select("src", F.explode_outer("targets").alias("dst"))), output_dir, "node", "group_id")


def link_components_job(spark: SparkSession, tables: str) -> DataFrame:
    return link_groups(table(spark, tables, "link_lines"))
