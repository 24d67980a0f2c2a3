"""The batch jobs: sources, operators and sinks wired into programs.

Each module holds the DataFrame logic of one family of jobs, a ``run_*``
function per job that reads text folders and writes text results, and
query functions that take ``(spark, tables_folder)`` and compute the same
result from the Parquet tables in that folder.
"""
