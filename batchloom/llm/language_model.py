"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts of the whole training corpus are kept as a table. The most frequent
words are symbols of the recurrent model; all others share classes by their last
letters, and inside such a class a word is as likely as its corpus count says.
The model is trained where the documents are: every task learns from its own
ones, and the weights are averaged after each round. Each training document is
used once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchloom.llm.gated_model import GatedModel
from batchloom.llm.tables import most_frequent, saved

#: Bytes of text whose documents run through the model together.
GROUP_BYTES = 24_000_000


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of about ``GROUP_BYTES`` of text, whole texts each."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            stop = min(len(ends), int(np.searchsorted(ends, before + GROUP_BYTES - size)) + 1)
            held.append(batch.slice(at, stop - at))
            size, at = size + int(ends[stop - 1] - before), stop
            if size >= GROUP_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def tokens(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the index of every token's word, and where each text starts.

    Words stand between ASCII white space, with A-Z in lower case. Every text is
    closed by an empty word; a null or empty text is that alone.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lists = pc.ascii_split_whitespace(trimmed)
    coded = pa.concat_arrays([lists.flatten(), pa.array([""], lists.type.value_type)]).dictionary_encode()
    of = coded.indices.to_numpy()
    offsets, filled = lists.offsets.to_numpy().astype(np.int64), pc.binary_length(trimmed).to_numpy() > 0
    # An empty text is already split into one empty word.
    of = np.insert(of[:-1], offsets[1:][filled], of[-1])
    return coded.dictionary.cast(pa.binary()).to_pylist(), of, offsets[:-1] + np.cumsum(filled) - filled


def ending_class(word: bytes, classes: int) -> int:
    """The class of an infrequent word, by its last two bytes."""
    return zlib.crc32(word[-2:]) % classes


def word_counts(texts: DataFrame, classes: int) -> DataFrame:
    """``word, key, ending, count`` of all tokens of ``texts(text)``; ``key`` is the word's 64-bit hash."""

    def run(batches):
        for batch in text_groups(batches):
            found, of, _ = tokens(batch.column("text"))
            endings = pa.array([ending_class(w, classes) for w in found], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), endings, pa.array(np.bincount(of, minlength=len(found)))], names=["word", "ending", "count"])

    counted = texts.select("text").mapInArrow(run, "word binary, ending int, count long")
    return counted.groupBy("word", "ending").agg(F.sum("count").alias("count")).withColumn("key", F.xxhash64("word"))


class Lexicon:
    """Model symbols and counts of the most frequent words; others are told by ``key``."""

    def __init__(self, frequent: list[tuple[bytes, int]], endings: dict[int, tuple[int, int]], model_words: int, classes: int):
        self.model_words, self.classes = model_words, classes
        self.ranks = {word: rank for rank, (word, _) in enumerate(frequent)}
        self.counts = np.array([*(count for _, count in frequent), 0], np.int64)  # the last one is for other words
        for word, count in frequent[:model_words]:  # an ending's share is that of its other words
            at = ending_class(word, classes)
            endings[at] = (endings[at][0] - count, endings[at][1] - 1)
        self.endings = [endings.get(c, (0, 0)) for c in range(classes)]
        self.within = np.log10([n + 0.5 * (kinds + 1) for n, kinds in self.endings])

    def symbol_counts(self) -> np.ndarray:
        words = np.zeros(self.model_words)
        own = self.counts[:-1][: self.model_words]
        words[: len(own)] = own
        return np.concatenate([words, [n for n, _ in self.endings]])

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Model symbol and count of each word; the count is 0 if the word isn't frequent."""
        ranks = np.fromiter((self.ranks.get(w, -1) for w in words), np.int32, len(words))
        endings = np.fromiter((ending_class(w, self.classes) for w in words), np.int32, len(words))
        return np.where((ranks < 0) | (ranks >= self.model_words), self.model_words + endings, ranks), self.counts[ranks]


def train(texts: DataFrame, model: GatedModel, lexicon, rounds: int = 2, rate: float = 0.1) -> GatedModel:
    """Fit ``model`` to ``texts(doc_id, text)``, a part of the rows in each round.

    Weights are averaged by the number of tokens behind them. The average is
    computed per weight, so that no task holds the models of all the others.
    """
    spark = texts.sparkSession
    for number in range(rounds):
        start = spark.sparkContext.broadcast(model)

        def run(batches, start=start):
            learner, seen = start.value, 0
            initial, squares = learner.vector(), {k: v.copy() for k, v in learner.squares.items()}
            for batch in text_groups(batches):
                found, of, starts = tokens(batch.column("text"))
                learner.run(np.split(lexicon.value.look_up(found)[0][of], starts[1:]), rate)
                seen += len(of)
            learned = learner.vector()
            learner.load(initial).squares = squares  # the worker may run another task
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array([learned], pa.list_(pa.float32())), pa.array([float(seen)])], names=["weights", "tokens"])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == number)
        learned = part.mapInArrow(run, "weights array<float>, tokens double").select("tokens", F.posexplode("weights").alias("at", "weight"))
        mean = F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")
        averaged = learned.groupBy("at").agg(mean.alias("weight")).toPandas()
        if len(averaged):
            model = model.load(averaged.sort_values("at")["weight"].to_numpy())
    return model


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_words: int = 200_000,
    word_classes: int = 16,
    class_size: int = 32,
    ending_classes: int = 48,
    hidden: int = 16,
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model learns from ``training`` (same columns). ``base_score`` is the
    smoothed unigram log10-probability, ``score`` the model's. A null or empty
    text is its end alone. The driver and the tasks hold the counts of at most
    ``frequent_words`` words; all others are joined to the count table.
    """
    spark = docs.sparkSession
    texts, learned = (df.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) for df in (docs, training))
    counts = saved(word_counts(learned, ending_classes), "word-counts")
    frequent = [(bytes(r["word"]), r["count"]) for r in most_frequent(counts, "count", frequent_words).collect()]
    frequent.sort(key=lambda item: (-item[1], item[0]))
    endings = {r["ending"]: (r["n"], r["kinds"]) for r in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("kinds")).collect()}
    total, distinct = sum(n for n, _ in endings.values()), sum(k for _, k in endings.values())
    lexicon = Lexicon(frequent, endings, word_classes * class_size, ending_classes)
    shared = spark.sparkContext.broadcast(lexicon)
    model = GatedModel(word_classes, class_size, ending_classes, hidden).start_from_counts(lexicon.symbol_counts())
    fitted = spark.sparkContext.broadcast(train(learned, model, shared))

    def run(batches):
        lexicon = shared.value
        for batch in text_groups(batches):
            found, of, starts = tokens(batch.column("text"))
            symbols, counts = lexicon.look_up(found)
            seen, inside = counts > 0, symbols >= lexicon.model_words
            logs = np.where(seen, np.log10(counts + 0.5), 0.0)
            # Within its class a word is as likely as its count says; rare words' counts follow by join.
            within = np.where(inside, logs - lexicon.within[np.maximum(symbols - lexicon.model_words, 0)], 0.0)
            keys, rare = np.zeros(len(found), np.uint64), ~seen[of]
            keys[~seen] = [xxhash.xxh64_intdigest(found[i], 42) for i in np.flatnonzero(~seen).tolist()]
            sizes = np.diff([*starts, len(of)])
            ends = np.cumsum([0, *np.add.reduceat(rare, starts, dtype=np.int64)]).astype(np.int32)
            scores = fitted.value.run(np.split(symbols[of], starts[1:])) / np.log(10) + np.add.reduceat(within[of], starts)
            columns = [batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(ends)), pa.array(np.add.reduceat(logs[of], starts)), pa.array(scores)]
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)[of[rare]]))], names=["doc_id", "n_tokens", "n_known", "logs", "score", "rare"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = texts.mapInArrow(run, f"doc_id {kind}, n_tokens long, n_known long, logs double, score double, rare array<long>")
    scored = saved(scored.withColumn("row", F.monotonically_increasing_id()), "document-scores")
    rare = scored.select("row", F.explode("rare").alias("key")).join(counts.select("key", "count"), "key", "left")
    found = F.coalesce("count", F.lit(0))
    rare = rare.groupBy("row").agg(F.sum(F.log10(found + 0.5)).alias("rare_logs"), F.sum((found > 0).cast("long")).alias("rare_known"))
    rest, seen = F.coalesce("rare_logs", F.lit(0.0)), F.coalesce("rare_known", F.lit(0))
    every = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + seen).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + rest - F.col("n_tokens") * every).alias("base_score"),
        (F.col("score") + rest).alias("score"),
    )
