"""Word counts, token tables and the positional inverted index of a corpus.

The corpus is a line table ``(file_name, line_offset, line)``, read from a
folder of UTF-8 text files or from the ``corpus_lines`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.operators import text as T
from batchloom.functions import tokens
from batchloom.operators.ordering import top_k, with_global_position
from batchloom.operators.pairs import neighbour_counts
from batchloom.operators.phrases import find_phrases
from batchloom.session import checkpoint_dir
from batchloom.sources import read_lines, read_lines_with_offsets, write_lines, write_text
from batchloom.tables import table


def corpus(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "corpus_lines")


# Word counts ---------------------------------------------------------------

def word_counts(lines: DataFrame) -> DataFrame:
    """``(word, count)`` over whitespace tokens; case and punctuation kept."""
    return T.word_count(lines, rule="whitespace")


def space_word_counts(lines: DataFrame) -> DataFrame:
    """``(word, count)`` over single-space pieces, the empty word included."""
    return T.word_count(lines, rule="space")


def run_word_count(spark: SparkSession, input_dir: str, output_dir: str, rule: str = "whitespace") -> None:
    """Count the words of a text folder; fails if ``output_dir`` exists."""
    lines = read_lines(spark, input_dir)
    counts = T.word_count(lines, rule=rule)
    write_text(counts, output_dir, "word", "count", mode="errorifexists")


def word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return word_counts(corpus(spark, tables))


def space_word_count_job(spark: SparkSession, tables: str) -> DataFrame:
    return space_word_counts(corpus(spark, tables))


def word_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return T.word_count(corpus(spark, tables), by=["file_name"])


def sorted_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts with each word's 1-based place in binary (UTF-8 byte) order."""
    counts = word_counts(corpus(spark, tables))
    return with_global_position(counts, ["word"]).select("position", "word", "count")


def top_words(spark: SparkSession, tables: str, k: int = 25) -> DataFrame:
    counts = word_counts(corpus(spark, tables))
    best = top_k(counts, [F.desc("count"), F.asc("word")], k, out="rank")
    return best.select("rank", "word", "count")


# Token tables --------------------------------------------------------------

def whitespace_tokens(spark: SparkSession, tables: str) -> DataFrame:
    lines = corpus(spark, tables)
    return T.explode_tokens(lines, keep=["file_name", "line_offset"]).select(
        "file_name", "line_offset", "position", "token"
    )


def space_tokens(spark: SparkSession, tables: str) -> DataFrame:
    lines = corpus(spark, tables)
    return T.explode_tokens(lines, rule="space", keep=["file_name", "line_offset"], out="piece").select(
        "file_name", "line_offset", "position", "piece"
    )


def long_lines(spark: SparkSession, tables: str, min_fields: int = 4) -> DataFrame:
    return T.long_lines(corpus(spark, tables), min_fields).select("file_name", "line_offset", "line", "tokens")


def line_token_stats(spark: SparkSession, tables: str) -> DataFrame:
    return T.line_token_stats(corpus(spark, tables))


# Inverted index ------------------------------------------------------------

def index_postings(lines: DataFrame) -> DataFrame:
    """``(word, postings)`` with postings sorted by file name, then offset."""
    return T.inverted_index(T.token_offsets(lines))


def index_text(index: DataFrame) -> DataFrame:
    """``(word, line)``: ``word TAB file: offset file: offset ...`` lines."""
    return index.select(
        "word", F.concat(F.col("word"), F.lit("\t"), T.render_postings("postings")).alias("line")
    )


def run_inverted_index(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Index a text folder by file base name and computed offset; replaces the output."""
    lines = read_lines_with_offsets(spark, input_dir)
    write_lines(index_text(index_postings(lines)), output_dir, "line", mode="overwrite")


def inverted_index_job(spark: SparkSession, tables: str) -> DataFrame:
    return index_postings(corpus(spark, tables))


def token_offsets(spark: SparkSession, tables: str) -> DataFrame:
    return T.token_offsets(corpus(spark, tables))


def postings_by_file(spark: SparkSession, tables: str) -> DataFrame:
    return T.postings_by_file(T.token_offsets(corpus(spark, tables)))


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return T.document_frequency(T.index_words(corpus(spark, tables)))


def inverted_index_text(spark: SparkSession, tables: str) -> DataFrame:
    return index_text(index_postings(corpus(spark, tables)))


def posting_gaps(spark: SparkSession, tables: str) -> DataFrame:
    return T.posting_gaps(T.token_offsets(corpus(spark, tables)))


# Search and language statistics ----------------------------------------------

def word_weights(lines: DataFrame) -> DataFrame:
    """TF-IDF of every word in every file; files without a word count as files too."""
    checkpoint_dir(lines.sparkSession)
    counts = T.word_count(lines, by=["file_name"]).checkpoint()
    return T.tf_idf(counts, lines.select("file_name").distinct().count())


def run_tfidf(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``word TAB file TAB tfidf`` lines; replaces the output."""
    write_lines(word_weights(read_lines(spark, input_dir)), output_dir, F.concat_ws("\t", "word", "file_name", "tfidf"))


def tfidf_job(spark: SparkSession, tables: str) -> DataFrame:
    return word_weights(corpus(spark, tables))


def word_pairs(lines: DataFrame) -> DataFrame:
    """How often each word follows another in the same line."""
    return neighbour_counts(lines, tokens("line"))


def run_word_pairs(spark: SparkSession, input_dir: str, output_dir: str) -> None:
    """Write ``word next_word TAB count TAB share`` lines; replaces the output."""
    line = F.concat_ws("\t", F.concat_ws(" ", "word", "next_word"), "count", "share")
    write_lines(word_pairs(read_lines(spark, input_dir)), output_dir, line)


def word_pair_frequency_job(spark: SparkSession, tables: str) -> DataFrame:
    return word_pairs(corpus(spark, tables))


def run_phrase_search(spark: SparkSession, input_dir: str, phrases: str, output_dir: str) -> None:
    """Write ``phrase TAB file TAB line_offset TAB position`` for every place of the phrases, one a line in ``phrases``."""
    found = find_phrases(read_lines_with_offsets(spark, input_dir), read_lines(spark, phrases), "line")
    write_lines(found, output_dir, F.concat_ws("\t", "phrase", "file_name", "line_offset", "position"))
