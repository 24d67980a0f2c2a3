"""Toxicity scores that see through disguised spelling.

Writers hide words by look-alike signs (``1d10t``), spaces between letters and
repeated letters. Each disguised word is seen as a letter sequence sent over a
noisy channel: every sign has a lattice of letters it may stand for, and Viterbi
decoding picks the likeliest spelling under a character language model. The
restored words are then scored by how often they occur in toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches, most_frequent, saved

#: Letters that a sign may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
#: Log-probabilities of the channel: a letter written as a sign, a letter repeated, a separator put in.
SUBSTITUTED, REPEATED, SEPARATED = -1.0, -0.5, -0.2
PUNCTUATION = ".,;:!?()[]{}<>\"'`´“”„«»…#%&*$|-_/\\~=+"

_SPACED = re.compile(r"(?<!\w)[^\s|](?:[ .\-_][^\s|]){2,}(?!\w)")
_TWICE = re.compile(r"([^\W\d_])\1")
_REPEATED = re.compile(r"(.)\1+")
_SIGN = re.compile(f"[{re.escape(''.join(LOOK_ALIKES))}]")


class CharacterModel:
    """How likely a letter follows: as in the words of a weighted list, or by letter trigrams outside it.

    A state is a space and the beginning of a listed word, or the last two signs of another word.
    """

    def __init__(self, words: dict[str, int]):
        self.starts, self.trigrams, self.contexts = Counter({" ": sum(words.values())}), Counter(), Counter()
        for word, weight in words.items():
            padded = f" {word} "
            for i in range(1, len(padded)):
                before = padded[max(0, i - 2) : i]
                self.starts[padded[: i + 1]] += weight
                self.trigrams[before + padded[i]] += weight
                self.contexts[before] += weight

    def lists(self, word: str) -> bool:
        return f" {word} " in self.starts

    def follow(self, state: str, letter: str) -> tuple[str, float]:
        """The state after ``letter`` and the letter's log-probability; a space ends the word."""
        known, longer = self.starts.get(state, 0), state + letter
        if count := self.starts.get(longer):
            return longer, math.log(count / (known + 1))
        before = state[-2:]
        share = (self.trigrams.get(before + letter, 0) + 0.1) / (self.contexts.get(before, 0) + 5.0)
        return longer[-2:], math.log(share / (known + 1))


def restore(written: str, model: CharacterModel) -> set[str]:
    """The listed words in the likeliest reading of ``written``, by Viterbi decoding of its letter lattice.

    A sign other than a letter or digit may also stand between two words.
    """
    paths: dict[str, tuple[float, tuple]] = {" ": (0.0, ())}
    for sign in f"{written} ":
        following: dict[str, tuple[float, tuple]] = {}

        def reach(state: str, score: float, words: tuple, following=following) -> None:
            if state not in following or score > following[state][0]:
                following[state] = (score, words)

        readings = [(sign, 0.0)] if sign.isalpha() else [(letter, SUBSTITUTED) for letter in LOOK_ALIKES.get(sign, "")]
        for state, (score, words) in paths.items():
            for letter, cost in readings:
                longer, change = model.follow(state, letter)
                reach(longer, score + cost + change, words)
                if state[-1] == letter:
                    reach(state, score + cost + REPEATED, words)
            if not sign.isalnum():
                reach(state, score + SEPARATED, words)
                if state != " ":
                    ended, change = model.follow(state, " ")
                    reach(" ", score + change, (words, ended[1:-1]) if ended in model.starts else words)
        paths = following or paths
    found, words = set(), paths[" "][1]
    while words:
        words, word = words
        found.add(word)
    return found


@dataclass
class ToxicityModel:
    """How toxic documents with a word are, the spelling model that finds disguised words, and words it must leave alone."""

    rates: dict[str, float]
    floor: float
    spelling: CharacterModel
    usual: frozenset[str] = frozenset()
    cache: dict[str, list[str]] = field(default_factory=dict)

    def __getstate__(self):
        return self.__dict__ | {"cache": {}}

    @cached_property
    def _letters(self) -> str:
        """The words with a rate, each letter once where it is repeated."""
        return "\n".join(_REPEATED.sub(r"\1", word) for word in self.rates)

    @cached_property
    def _shortest(self) -> int:
        return min(map(len, self.rates), default=0)

    def toxic_words(self, token: str) -> list[str]:
        """The words with a rate in ``token``, as they are written and restored."""
        word = token.strip(PUNCTUATION)
        if word in self.rates:
            return [word]
        if word in self.usual:
            return []
        # Such a word has no other reading, or is a common one of its own.
        if word.isalpha() and not _SIGN.search(token) and (not _TWICE.search(word) or self.spelling.lists(word)):
            return []
        if not any(c.isalpha() for c in token):
            return []
        # Letters in a row stay in one word in every reading, and signs add no more letters than they are.
        if word.isalpha() and len(token) - len(word) < self._shortest and _REPEATED.sub(r"\1", word) not in self._letters:
            return []
        written = "".join(c if c.isalpha() else " " for c in token).split()
        return [w for w in {*written, *restore(token, self.spelling)} if w in self.rates]

    def score(self, text: str | None) -> float:
        """The chance, from 0 to 1, that at least one word makes the text toxic."""
        text = (text or "").lower()
        found, cache = set(), self.cache
        for token in {*text.split(), *_SPACED.findall(text)}:
            words = cache.get(token)
            if words is None:
                if len(cache) >= 500_000:
                    cache.clear()
                words = cache[token] = self.toxic_words(token)
            found.update(words)
        return 1 - (1 - self.floor) * math.prod(1 - self.rates[w] for w in sorted(found))


def distinct_words(text: Column | str) -> Column:
    """The distinct lower-case words of a text, joined by single spaces: less to move than the text or an array."""
    return F.array_join(F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")), " ")


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``words, toxic`` of the documents that ``labels`` covers, the words as by :func:`distinct_words`.

    Both tables grow with the corpus, so they always meet in a shuffled join.
    """
    known = labels.select(id_col, F.col(label_col).alias("toxic")).where("toxic is not null")
    return docs.select(id_col, distinct_words(text_col).alias("words")).join(known.hint("merge"), id_col).drop(id_col)


def learn_toxicity(
    labelled: DataFrame,
    frequent_words: int = 50_000,
    min_rates: tuple[float, ...] = (0.8, 0.6, 0.4),
    prior_documents: float = 20.0,
) -> ToxicityModel:
    """Fit the model to ``labelled(words, toxic)``, where ``toxic`` is 1 for toxic and 0 for clean texts.

    ``words`` holds a text's distinct words, see :func:`distinct_words`. Every
    distinct text is one document, however many copies of it there are, and toxic
    if at least half of them are labelled so; case and signs don't make a text
    distinct. Words are counted once per document. A word's rate is the share of
    toxic ones among its documents, drawn towards the overall share as if
    ``prior_documents`` more had been seen. Words are accepted in steps, the
    surest first (``min_rates``); a toxic document that holds an accepted word is
    no evidence for its other words, which copies of it would make look toxic too.
    Candidates stay in a table, and the driver receives accepted words only.

    The spelling model takes the ``frequent_words`` most frequent words. Every word
    found mostly in clean texts, however rare, that it would read as a toxic one is
    put on the list of words that are never restored. Rows without words or label are
    left out.
    """
    rows = labelled.select(F.col("toxic").cast("int").alias("toxic"), "words").where("words is not null and toxic is not null")
    label = (F.avg("toxic") >= 0.5).cast("int").alias("toxic")
    rows = saved(rows.groupBy(F.xxhash64("words").alias("key")).agg(label, F.first("words").alias("words")).drop("key"), "labelled-texts")
    word = F.explode(F.split("words", " ")).alias("word")
    counts = saved(
        rows.select("toxic", word)
        .where("word <> ''")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("documents"))
        .where("documents > 2"),
        "word-toxicity",
    )
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    prior = prior_documents * share
    telling = counts.where((F.col("toxic") + prior) / (F.col("documents") + prior_documents) >= min_rates[-1])
    # A word found mostly in toxic documents may be a misspelt insult, so it isn't listed as a word of its own.
    usual = counts.where("2 * toxic < documents")
    frequent = {r["word"]: r["documents"] for r in most_frequent(usual, "documents", frequent_words).collect()}

    toxic = rows.where("toxic = 1").withColumn("row", F.monotonically_increasing_id()).select("row", word)
    candidates = telling.select("word", "documents", (F.col("documents") - F.col("toxic")).alias("clean"))
    left = saved(toxic.join(candidates.hint("merge"), "word"), "toxic-words")
    rates, spelling = {}, frequent
    for least in min_rates:
        seen = left.groupBy("word", "documents", "clean").count()
        sure = seen.withColumn("rate", (F.col("count") + prior) / (F.col("count") + F.col("clean") + prior_documents)).where(F.col("rate") >= least).collect()
        rates |= {r["word"]: r["rate"] for r in sure}
        spelling |= {r["word"]: r["documents"] for r in sure}
        accepted = left.sparkSession.createDataFrame([(r["word"],) for r in sure], "word string")
        left = saved(left.join(left.join(F.broadcast(accepted), "word").select("row").distinct(), "row", "left_anti"), "toxic-words")
    model = ToxicityModel(rates, min(share, 0.02), CharacterModel(spelling))
    return replace(model, usual=_misread(usual, model))


def _misread(usual: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """The words of ``usual`` that ``model`` would restore to toxic ones; few, as they must look like one."""
    shared = usual.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        misread = [not model.rates.keys().isdisjoint(restore(w.as_py(), model.spelling)) for w in batch.column("word")]
        return batch.filter(pa.array(misread, pa.bool_()))

    # Other words of letters alone are never restored.
    doubled = usual.select("word").where(F.col("word").rlike(r"(\p{L})\1"))
    return frozenset(r["word"] for r in map_batches(doubled, run, "word string").collect())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) in place of any columns so named.

    A null or empty text gets the lowest score.
    """
    added = ("score", "predicted")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t.as_py()) for t in batch.column(text_col)]
        columns = [pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())]
        return pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return map_batches(kept, run, f"{fields}, score double, predicted int")
