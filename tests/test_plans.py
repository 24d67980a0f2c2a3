"""The physical plans the operators are meant to produce."""

import pytest
from pyspark.sql import functions as F

from batchloom.operators.joins import lookup
from batchloom.operators.ordering import top_k
from batchloom.plans import corpus, products, staff
from batchloom.tables import table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture()
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("strategy, node", [("broadcast", "BroadcastHashJoin"), ("shuffle", "ShuffledHashJoin"), ("merge", "SortMergeJoin")])
def test_lookup_strategies_pick_their_join(spark, tables, strategy, node):
    p = table(spark, tables, "products").select("product_id", "price", "code")
    df = lookup(p, table(spark, tables, "code_names"), "code", "name", "entry_id", strategy=strategy)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert node in plan_text(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_top_k_is_a_bounded_top_k(spark, tables):
    df = top_k(table(spark, tables, "products"), [F.desc("price"), F.asc("product_id")], 10)
    assert "TakeOrderedAndProject" in plan_text(df)


def test_word_count_combines_before_the_shuffle(spark, tables):
    text = plan_text(corpus.word_count_job(spark, tables))
    assert "partial_count" in text and "Generate" in text


@pytest.mark.parametrize("query", [corpus.word_count_job, corpus.token_offsets, staff.salary_selection_job, products.four_joins_job])
def test_no_python_evaluation_in_the_plan(spark, tables, query):
    text = plan_text(query(spark, tables))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInArrow" not in text


def test_scans_read_only_needed_columns(spark, tables):
    text = plan_text(products.products_per_code(spark, tables))
    assert "ReadSchema: struct<product_id:bigint,code:string>" in text


def test_price_filter_reaches_the_scan(spark, tables):
    text = plan_text(products.top_priced_products(spark, tables))
    assert "PushedFilters: [IsNotNull(price)]" in text
