"""Scans and sinks: text folders in, typed DataFrames out, and back to text."""

from batchloom.sources.lines import (
    decoded_file_name,
    read_lines,
    read_lines_with_offsets,
    read_tagged,
)
from batchloom.sources.cells import read_adjacency, read_matrix, read_points
from batchloom.sources.ranges import read_mixed_lines
from batchloom.sources.sinks import write_lines, write_text

__all__ = [
    "decoded_file_name",
    "read_lines",
    "read_lines_with_offsets",
    "read_mixed_lines",
    "read_tagged",
    "read_adjacency",
    "read_matrix",
    "read_points",
    "write_lines",
    "write_text",
]
