"""Command-line entry: ``python -m batchloom <job> <input> <output> [options]``.

Every job reads folders of UTF-8 text files and writes text results. Run with
``--help`` for the list of jobs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from batchloom.plans import clustering, corpus, matrices, movies, products, ranking, staff, trips, videos


def _jobs():
    return {
        "word-count": (corpus.run_word_count, "Whitespace word counts; fails if the output exists"),
        "space-word-count": (lambda s, i, o: corpus.run_word_count(s, i, o, rule="space"), "Single-space word counts; fails if the output exists"),
        "inverted-index": (corpus.run_inverted_index, "Positional inverted index"),
        "genre-count": (movies.run_genre_count, "Genre counts of movie lines"),
        "weekday-trips": (trips.run_weekday_totals, "Trips and vehicles per base and weekday"),
        "top-categories": (videos.run_top_categories, "Best video categories by mean rating (--k)"),
        "salary-selection": (staff.run_salary_selection, "Employees at or above a salary (--threshold)"),
        "top-salaries": (staff.run_top_salaries, "Highest-paid employees (--k)"),
        "broadcast-lookup": (lambda s, i, o: products.run_lookup(s, i, o, "broadcast"), "Product names by broadcast lookup"),
        "shuffle-lookup": (lambda s, i, o: products.run_lookup(s, i, o, "shuffle"), "Product names by shuffled lookup"),
        "sorted-lookup": (lambda s, i, o: products.run_lookup(s, i, o, "merge"), "Product names by sort-merge lookup, ordered by code"),
        "matrix-add": (matrices.run_matrix_add, "Sum of every matrix file"),
        "matrix-multiply": (matrices.run_matrix_multiply, "Product of matrix_a and matrix_b"),
        "pagerank": (ranking.run_pagerank, "Three rounds of the rank recurrence (--rounds, --state to resume and report changes)"),
        "link-distance": (ranking.run_link_distances, "Links from a start node to every reachable one (--start)"),
        "link-groups": (ranking.run_link_groups, "Groups of nodes connected by links, whatever their direction"),
        "also-listed": (videos.run_also_listed, "Videos most often related to the same videos (--k)"),
        "most-viewed": (videos.run_most_viewed, "Most viewed videos of every category (--k)"),
        "rolling-week": (trips.run_rolling_week, "Daily trips per base with the total of the last seven days"),
        "department-pay": (staff.run_department_pay, "Records and total, median and highest salary per department"),
        "word-pairs": (corpus.run_word_pairs, "How often each word follows another"),
        "tfidf": (corpus.run_tfidf, "TF-IDF weight of every word in every file"),
        "choose-k": (clustering.run_choose_k, "Cost of k-means for every number of clusters (--k, --rounds)"),
        "dense-clusters": (clustering.run_dense_clusters, "Density clusters and outliers of 'id x y' points (--radius, --min-points)"),
        "kmeans": (clustering.run_kmeans, "K-means from eight fixed centres, or from data points (--k, --seed, --rounds)"),
    }


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m batchloom", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, help_text) in jobs.items():
        p = sub.add_parser(name, help=help_text)
        p.add_argument("input")
        p.add_argument("output")
        if name in ("top-categories", "top-salaries"):
            p.add_argument("--k", type=int, default=None)
        if name == "also-listed":
            p.add_argument("--k", type=int, default=videos.RECOMMENDATIONS, help="videos kept for each video")
        if name == "most-viewed":
            p.add_argument("--k", type=int, default=videos.MOST_VIEWED, help="videos kept for each category")
        if name == "dense-clusters":
            p.add_argument("--radius", type=float, default=clustering.RADIUS)
            p.add_argument("--min-points", type=int, default=clustering.MIN_POINTS)
        if name == "choose-k":
            p.add_argument("--k", type=int, default=clustering.LARGEST_K, help="largest number of clusters")
            p.add_argument("--rounds", type=int, default=clustering.ITERATIONS)
        if name == "link-distance":
            p.add_argument("--start", type=int, required=True, help="the node to start from")
        if name == "pagerank":
            p.add_argument("--rounds", type=int, default=ranking.ITERATIONS)
            p.add_argument("--state", default=None, help="shared folder that keeps finished rounds")
        if name == "salary-selection":
            p.add_argument("--threshold", type=int, default=staff.SALARY_THRESHOLD)
        if name == "kmeans":
            p.add_argument("--k", type=int, default=None, help="start from this many data points")
            p.add_argument("--seed", type=int, default=clustering.DEFAULT_SEED)
            p.add_argument("--rounds", type=int, default=clustering.ITERATIONS)
    joins = sub.add_parser("four-joins", help="Inner, left, right and full joins of products and codes")
    joins.add_argument("products")
    joins.add_argument("codes")
    joins.add_argument("output_prefix")
    unmatched = sub.add_parser("unmatched-codes", help="Product codes without an entry, and the known codes probably meant")
    unmatched.add_argument("products")
    unmatched.add_argument("codes")
    unmatched.add_argument("output")
    search = sub.add_parser("phrase-search", help="Every place where one of many phrases occurs word for word")
    search.add_argument("input")
    search.add_argument("phrases", help="text with one phrase a line")
    search.add_argument("output")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"batchloom {args.job}").getOrCreate()
    if args.job == "four-joins":
        products.run_four_joins(spark, args.products, args.codes, args.output_prefix)
    elif args.job == "unmatched-codes":
        products.run_unmatched_codes(spark, args.products, args.codes, args.output)
    elif args.job == "phrase-search":
        corpus.run_phrase_search(spark, args.input, args.phrases, args.output)
    elif args.job == "top-categories" and args.k is not None:
        videos.run_top_categories(spark, args.input, args.output, args.k)
    elif args.job == "top-salaries" and args.k is not None:
        staff.run_top_salaries(spark, args.input, args.output, args.k)
    elif args.job == "salary-selection":
        staff.run_salary_selection(spark, args.input, args.output, args.threshold)
    elif args.job == "also-listed":
        videos.run_also_listed(spark, args.input, args.output, args.k)
    elif args.job == "most-viewed":
        videos.run_most_viewed(spark, args.input, args.output, args.k)
    elif args.job == "dense-clusters":
        clustering.run_dense_clusters(spark, args.input, args.output, args.radius, args.min_points)
    elif args.job == "choose-k":
        clustering.run_choose_k(spark, args.input, args.output, args.k, args.rounds)
    elif args.job == "link-distance":
        ranking.run_link_distances(spark, args.input, args.output, args.start)
    elif args.job == "pagerank":
        ranking.run_pagerank(spark, args.input, args.output, args.rounds, args.state)
    elif args.job == "kmeans":
        clustering.run_kmeans(spark, args.input, args.output, args.k, args.seed, args.rounds)
    else:
        jobs[args.job][0](spark, args.input, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
