"""Employee records: salary selection, top salaries and the department order.

Staff lines ``emp_id|dept_id|salary|emp_info`` collapse empty fields, so
later fields shift left, and lines with fewer than four pieces are skipped.
Lines whose id or salary is not an integer go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.operators.ordering import top_k, with_group_position
from batchloom.operators.relational import select_at_least
from batchloom.session import checkpoint_dir
from batchloom.sources import read_lines_with_offsets, write_lines
from batchloom.sources.records import STAFF_COLUMNS, parse_staff, rejects, valid, write_rejects
from batchloom.tables import table

SALARY_THRESHOLD = 3_500_000
TOP_K = 3


def staff(lines: DataFrame) -> DataFrame:
    """Valid typed staff records."""
    return valid(parse_staff(lines), STAFF_COLUMNS)


def salary_selection(lines: DataFrame, threshold: int = SALARY_THRESHOLD) -> DataFrame:
    """``(emp_id, salary)`` of every valid line paid at least ``threshold``."""
    return select_at_least(staff(lines), "salary", ["emp_id", "salary"], threshold)


def top_salaries(lines: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best-paid records, numbered lowest salary first."""
    order = [F.desc("salary"), F.asc("emp_id"), F.asc("dept_id"), F.asc("emp_info")]
    lowest_first = [F.asc("salary"), F.asc("emp_id"), F.asc("dept_id"), F.asc("emp_info")]
    best = top_k(staff(lines), order, k, out="position", numbered_by=lowest_first)
    return best.select("position", "emp_id", "dept_id", "salary", "emp_info")


def department_order(lines: DataFrame) -> DataFrame:
    """Each valid record's place within its department, by salary descending."""
    order = [F.desc("salary"), F.asc("emp_id"), F.asc("emp_info"), F.asc("file_name"), F.asc("line_offset")]
    ranked = with_group_position(staff(lines), ["dept_id"], order)
    return ranked.select("file_name", "line_offset", "dept_id", "emp_id", "salary", "position")


def conflicting_ids(lines: DataFrame) -> DataFrame:
    """Employee ids whose valid records disagree on salary.

    Returns ``(emp_id, records, salaries)``: the number of valid records of
    the id and its distinct salaries in ascending order. Counted per
    (id, salary) first, so an id with very many records is combined inside
    every task.
    """
    per_salary = staff(lines).groupBy("emp_id", "salary").agg(F.count(F.lit(1)).alias("__n"))
    per_id = per_salary.groupBy("emp_id").agg(
        F.sum("__n").alias("records"), F.sort_array(F.collect_list("salary")).alias("salaries")
    )
    return per_id.where(F.size("salaries") > 1)


def run_salary_selection(spark: SparkSession, input_dir: str, output_dir: str, threshold: int = SALARY_THRESHOLD) -> None:
    """Write ``emp_id|salary`` lines; bad numbers go to ``<output>_quarantine``."""
    lines = read_lines_with_offsets(spark, input_dir)
    write_lines(salary_selection(lines, threshold), output_dir, F.concat_ws("|", "emp_id", "salary"))
    write_rejects(parse_staff(lines), output_dir)


def run_top_salaries(spark: SparkSession, input_dir: str, output_dir: str, k: int = TOP_K) -> None:
    """Write the ``k`` best-paid records as ``emp_id|dept_id|salary|emp_info``, lowest first."""
    lines = read_lines_with_offsets(spark, input_dir)
    best = top_salaries(lines, k).orderBy("position").coalesce(1)
    write_lines(best, output_dir, F.concat_ws("|", "emp_id", "dept_id", "salary", "emp_info"))
    write_rejects(parse_staff(lines), output_dir)


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "staff_lines")


def salary_selection_job(spark: SparkSession, tables: str) -> DataFrame:
    return salary_selection(_lines(spark, tables))


def top_salaries_job(spark: SparkSession, tables: str) -> DataFrame:
    return top_salaries(_lines(spark, tables))


def parse_staff_records(spark: SparkSession, tables: str) -> DataFrame:
    return staff(_lines(spark, tables))


def staff_rejects(spark: SparkSession, tables: str) -> DataFrame:
    return rejects(parse_staff(_lines(spark, tables)), with_reason=True)


def department_top_salary_order(spark: SparkSession, tables: str) -> DataFrame:
    return department_order(_lines(spark, tables))


def staff_conflicting_ids(spark: SparkSession, tables: str) -> DataFrame:
    return conflicting_ids(_lines(spark, tables))


def department_pay(records: DataFrame) -> DataFrame:
    """``(dept_id, records, total_salary, median_salary, top_salary)`` of every department.

    The median is the salary at the middle place of the department's order, or the
    mean of both middle ones. Places come from a sort that many tasks share, so a
    department with very many records isn't held by one of them.
    """
    checkpoint_dir(records.sparkSession)
    pay = records.select("dept_id", "salary").checkpoint()
    totals = pay.groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("records"), F.sum("salary").alias("total_salary"), F.max("salary").alias("top_salary")
    )
    placed = with_group_position(pay, ["dept_id"], ["salary"]).join(totals, "dept_id")
    middle = F.col("position").isin(F.expr("(records + 1) div 2"), F.expr("records div 2 + 1"))
    medians = placed.where(middle).groupBy("dept_id", "records", "total_salary", "top_salary").agg(F.avg("salary").alias("median_salary"))
    return medians.select("dept_id", "records", "total_salary", "median_salary", "top_salary")


def run_department_pay(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``dept_id|records|total|median|top`` lines; bad numbers go to ``<output>_quarantine``."""
    checkpoint_dir(spark)
    parsed = parse_staff(read_lines_with_offsets(spark, input_dir)).checkpoint()
    pay = department_pay(valid(parsed, STAFF_COLUMNS))
    write_lines(pay, output_dir, F.concat_ws("|", *pay.columns))
    write_rejects(parsed, output_dir)


def department_pay_job(spark: SparkSession, tables: str) -> DataFrame:
    return department_pay(staff(_lines(spark, tables)))
