"""Products and their category codes: four joins, lookups, orderings and top-k.

Codes match by exact string equality (untrimmed, case-sensitive) and a NULL
code never matches. A lookup gives exactly one row per product row: the code
list is first reduced to its latest entry per code (largest ``entry_id``).
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.operators.joins import join, latest_per_key, lookup
from batchloom.operators.ordering import top_k, with_group_position
from batchloom.sources import read_lines, read_lines_with_offsets, read_tagged, write_lines
from batchloom.functions import fields, render, strip
from batchloom.tables import table

PRODUCT_COLUMNS = ["product_id", "price", "code"]
JOIN_SUFFIXES = {"inner": "_join", "left": "_leftOuterJoin", "right": "_rightOuterJoin", "full": "_fullOuterJoin"}


def _products(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "products")


def _codes(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "code_names")


# Reading the two relations from one folder of pipe-separated text files.

def read_relations(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Products from files whose name contains ``relation_a``; codes from all others.

    Products are ``product_id|price|code`` and codes ``code|name``; the code
    list's line position (file, offset) orders its entries.
    """
    is_product = F.col("file_name").contains("relation_a")
    f = fields("line", "|")
    products = read_tagged(spark, input_dir, {"products": is_product}).select(
        F.get(f, 0).cast("bigint").alias("product_id"),
        F.get(f, 1).cast("int").alias("price"),
        F.get(f, 2).alias("code"),
    )
    # Later lines win: (file name, offset) orders the entries.
    codes = read_tagged(spark, input_dir, {"codes": ~is_product}, with_offsets=True).select(
        F.struct("file_name", "line_offset").alias("entry_id"),
        F.get(f, 0).alias("code"),
        F.get(f, 1).alias("name"),
    )
    return products, codes


# The four relational joins -------------------------------------------------

def code_joins(products: DataFrame, codes: DataFrame, how: str) -> DataFrame:
    """``(code, product_id, price, entry_id, name)`` for one join kind."""
    return join(products.select(*PRODUCT_COLUMNS), codes.select("code", "entry_id", "name"), "code", how).select(
        "code", "product_id", "price", "entry_id", "name"
    )


def _rows_of_joins() -> dict[str, Column]:
    """For each join kind, which rows of the full join belong to it."""
    has_product, has_entry = F.col("product_id").isNotNull(), F.col("entry_id").isNotNull()
    return {"inner": has_product & has_entry, "left": has_product, "right": has_entry, "full": F.lit(True)}


def four_joins(products: DataFrame, codes: DataFrame) -> DataFrame:
    """All four join results, each row tagged with its ``join_kind``.

    The full join is computed once; the inner, left and right results are
    its rows that have both sides, a product side, or an entry side.
    """
    kinds = F.array(*[F.when(belongs, F.lit(kind)) for kind, belongs in _rows_of_joins().items()])
    return code_joins(products, codes, "full").select(
        F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("join_kind"), "code", "product_id", "price", "name"
    )


def write_join_outputs(products: DataFrame, codes: DataFrame, output_prefix: str) -> None:
    """Write the four joins to ``<prefix>_join``, ``_leftOuterJoin``, ``_rightOuterJoin`` and ``_fullOuterJoin``.

    The full join is computed once and kept while the four filtered results
    are written. Rows print as ``code TAB product_id|price|name`` with NULL as
    an empty field; each folder must not exist yet.
    """
    rows = code_joins(products, codes, "full").persist()
    try:
        line = F.concat(F.coalesce(F.col("code"), F.lit("")), F.lit("\t"), render("|", "product_id", "price", "name"))
        for kind, belongs in _rows_of_joins().items():
            write_lines(rows.where(belongs), output_prefix + JOIN_SUFFIXES[kind], line, mode="errorifexists")
    finally:
        rows.unpersist()


def run_four_joins(spark: SparkSession, products_dir: str, codes_dir: str, output_prefix: str) -> None:
    """Join the product files of ``products_dir`` to the code files of ``codes_dir`` four ways."""
    write_join_outputs(_read_products(spark, products_dir), _read_codes(spark, codes_dir), output_prefix)


def _read_products(spark: SparkSession, path: str) -> DataFrame:
    f = fields("line", "|")
    return read_lines(spark, path).select(
        F.get(f, 0).cast("bigint").alias("product_id"), F.get(f, 1).cast("int").alias("price"), F.get(f, 2).alias("code")
    )


def _read_codes(spark: SparkSession, path: str) -> DataFrame:
    f = fields("line", "|")
    return read_lines_with_offsets(spark, path).select(
        F.struct("file_name", "line_offset").alias("entry_id"), F.get(f, 0).alias("code"), F.get(f, 1).alias("name")
    )


# Lookups -------------------------------------------------------------------

def named_products(products: DataFrame, codes: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """``(product_id, price, code, name)``, one row per product row."""
    return lookup(products.select(*PRODUCT_COLUMNS), codes, "code", "name", "entry_id", strategy=strategy)


def run_lookup(spark: SparkSession, input_dir: str, output_dir: str, strategy: str = "broadcast") -> None:
    """Look names up for the products in ``input_dir`` and write ``id TAB price TAB name``.

    Products are the files whose names contain ``relation_a``, codes all
    other files. A miss prints ``null`` for the broadcast strategy and an
    empty field for the shuffle and merge strategies. ``merge`` writes each
    output file ordered by code.
    """
    products, codes = read_relations(spark, input_dir)
    named = named_products(products, codes, strategy)
    if strategy == "merge":
        named = named.sortWithinPartitions("code")
    miss = "null" if strategy == "broadcast" else ""
    write_lines(named, output_dir, render("\t", "product_id", "price", "name", null_text=miss))


def broadcast_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    return named_products(_products(spark, tables), _codes(spark, tables), "broadcast").select("product_id", "price", "name")


def shuffle_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    return named_products(_products(spark, tables), _codes(spark, tables), "shuffle").select("product_id", "price", "name")


def sorted_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    named = named_products(_products(spark, tables), _codes(spark, tables), "merge")
    return named.sortWithinPartitions("code").select("product_id", "price", "name")


def latest_code_names(spark: SparkSession, tables: str) -> DataFrame:
    return latest_per_key(_codes(spark, tables), "code", "entry_id", ["name"], count_as="entries").select(
        "code", "entry_id", "name", "entries"
    )


def four_joins_job(spark: SparkSession, tables: str) -> DataFrame:
    return four_joins(_products(spark, tables), _codes(spark, tables))


def inner_join_codes(spark: SparkSession, tables: str) -> DataFrame:
    return code_joins(_products(spark, tables), _codes(spark, tables), "inner")


def left_join_codes(spark: SparkSession, tables: str) -> DataFrame:
    return code_joins(_products(spark, tables), _codes(spark, tables), "left")


def right_join_codes(spark: SparkSession, tables: str) -> DataFrame:
    return code_joins(_products(spark, tables), _codes(spark, tables), "right")


def full_join_codes(spark: SparkSession, tables: str) -> DataFrame:
    return code_joins(_products(spark, tables), _codes(spark, tables), "full")


# Orderings and top-k -------------------------------------------------------

def products_by_code_order(spark: SparkSession, tables: str) -> DataFrame:
    """Each product row's place within its code group, by price descending (NULL last)."""
    order = [F.desc_nulls_last("price"), F.asc("product_id")]
    ranked = with_group_position(_products(spark, tables).select(*PRODUCT_COLUMNS), ["code"], order)
    return ranked.select("code", "product_id", "price", "position").orderBy(F.asc_nulls_last("code"), "position")


def _top_priced(products: DataFrame, k: int) -> DataFrame:
    priced = products.where(F.col("price").isNotNull()).select(*PRODUCT_COLUMNS)
    return top_k(priced, [F.desc("price"), F.asc("product_id")], k, out="position", numbered_by=["price", "product_id"])


def top_priced_products(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    return _top_priced(_products(spark, tables), k).select("position", "product_id", "price", "code")


def top_priced_products_named(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    priced = _products(spark, tables).where(F.col("price").isNotNull()).select(*PRODUCT_COLUMNS)
    best = top_k(priced, [F.desc("price"), F.asc("product_id")], k, out="rank")
    named = lookup(best, _codes(spark, tables), "code", "name", "entry_id", strategy="broadcast")
    return named.select("rank", "product_id", "price", "code", "name")


def products_per_name(spark: SparkSession, tables: str) -> DataFrame:
    named = lookup(_products(spark, tables).select(*PRODUCT_COLUMNS), _codes(spark, tables), "code", "name", "entry_id")
    return named.groupBy("name").agg(
        F.count(F.lit(1)).alias("products"), F.sum(F.col("price").cast("long")).alias("price_total")
    )


def products_per_code(spark: SparkSession, tables: str) -> DataFrame:
    per_id = _products(spark, tables).groupBy("code", "product_id").agg(F.count(F.lit(1)).alias("__n"))
    return per_id.groupBy("code").agg(F.sum("__n").alias("products"), F.count(F.lit(1)).alias("distinct_ids"))


def code_name_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Codes whose entries carry more than one distinct name (NULL counted as a name).

    Returns ``(code, entries, names, latest_name)``: these are the codes for
    which the latest-entry rule of the lookups decides the result.
    """
    codes = _codes(spark, tables)
    latest = latest_per_key(codes, "code", "entry_id", ["name"], count_as="entries")
    distinct_names = codes.groupBy("code", "name").agg(F.lit(1).alias("__one")).groupBy("code").agg(
        F.count(F.lit(1)).alias("names")
    )
    return (
        latest.join(distinct_names, "code")
        .where(F.col("names") > 1)
        .select("code", "entries", "names", F.col("name").alias("latest_name"))
    )


# Codes without a name -------------------------------------------------------

def _loosely(code: str) -> Column:
    """A code without outer blanks and control characters, A-Z as a-z."""
    return F.translate(strip(F.col(code)), ascii_uppercase, ascii_lowercase)


def unmatched_codes(products: DataFrame, codes: DataFrame) -> DataFrame:
    """``(code, products, candidates)`` for every product code that no entry has exactly.

    ``candidates`` are the known codes that differ only in outer blanks or in the case of
    A-Z, in binary order. Products are counted per code before any join, so a code of very
    many products is one row.
    """
    counts = products.groupBy("code").agg(F.count(F.lit(1)).alias("products"))
    known = codes.select("code").where("code IS NOT NULL").distinct()
    unmatched = counts.join(known, "code", "left_anti").withColumn("__loose", _loosely("code"))
    meant = known.groupBy(_loosely("code").alias("__loose")).agg(F.sort_array(F.collect_list("code")).alias("candidates"))
    none = F.array().cast("array<string>")
    return unmatched.join(meant, "__loose", "left").select("code", "products", F.coalesce("candidates", none).alias("candidates"))


def run_unmatched_codes(spark: SparkSession, products_dir: str, codes_dir: str, output_dir: str) -> None:
    """Write ``code TAB products TAB candidates`` lines, candidates separated by ``|``; replaces the output."""
    found = unmatched_codes(_read_products(spark, products_dir), _read_codes(spark, codes_dir))
    write_lines(found, output_dir, render("\t", "code", "products", F.array_join("candidates", "|")))


def unmatched_codes_job(spark: SparkSession, tables: str) -> DataFrame:
    return unmatched_codes(_products(spark, tables), _codes(spark, tables))
