"""The corpus operators applied to the table of documents, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchloom.llm import byte_bpe, fill_in_middle, language_id, quality_rules, toxicity, warc
from batchloom.llm.block_naming import exact_duplicates
from batchloom.llm.language_model import score_documents
from batchloom.llm.packing import pack_documents
from batchloom.llm.periodic_runs import periodic_runs
from batchloom.llm.sharding import shard_documents
from batchloom.llm.simhash import near_duplicates
from batchloom.llm.tables import documents, fold, labels, saved
from batchloom.llm.token_counts import token_counts as count_tokens
from batchloom.session import scratch_path

#: Closes every document in a packed sequence.
END_ID = 2


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether the base test and the learned rules keep it."""
    counts = saved(quality_rules.with_text_counts(documents(spark, folder)), "text-counts")
    known = labels(spark, folder).select("doc_id", "quality")
    return quality_rules.judge(counts, quality_rules.fit_rules(counts.join(known, "doc_id")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Longest-match token counts of every document under the byte-level vocabulary."""
    return count_tokens(documents(spark, folder), byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents on 16 shards of equal row counts, equal texts together where they fit."""
    return shard_documents(documents(spark, folder), 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 1024 tokens."""
    return pack(documents(spark, folder))


def pack(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 1024 tokens."""
    codec = byte_bpe.Codec(byte_bpe.read_json_ranks(_tokenizer("byte_bpe_50k.json")))
    return pack_documents(docs, codec.encode, END_ID, 1024)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark, folder), ranks), ranks)
    return coded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, folder), shingle_words=4, max_distance=4)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-likelihood of every document; a fifth of the documents is held out from learning."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 5) == 1
    scored = score_documents(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is held out from learning."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 3) == 1
    learned = language_id.learn_dictionaries(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), learned)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the documents is held out from learning."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = fold("doc_id", 4) == 2
    known = toxicity.with_labels(docs.where(~held_out), labels(spark, folder))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(known))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one of its equal texts that stays."""
    return exact_duplicates(documents(spark, folder))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from web archives that store equal payloads once."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    archives = scratch_path(spark, "archives")
    warc.write_archives(pages, archives)
    records = warc.read_archives(spark, archives)
    id_type = pages.schema["page_id"].dataType

    def page_id(urn: str) -> Column:
        return F.nullif(F.substring_index(urn, ":", -1), F.lit("")).cast(id_type)

    is_revisit = F.col("record_type") == "revisit"
    return records.select(
        page_id("record_id").alias("page_id"),
        F.when(is_revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document in short: their number, the strongest one, and digests of all runs and of the collapsed text."""
    one = F.expr("transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n')")
    return periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(one, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def middle_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut for filling in the middle, with digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(documents(spark, folder))
    return cut.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
