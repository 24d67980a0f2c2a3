"""batchloom: batch text, relational, matrix, graph and clustering jobs on Spark.

Every operator is a plain function from DataFrames to a DataFrame, built from
Spark's own expressions so that Catalyst plans, prunes and codegens the work.
The jobs in :mod:`batchloom.plans` wire the sources, operators and sinks into
command-line programs that read folders of text files and write text results.
"""

__version__ = "0.1.0"
