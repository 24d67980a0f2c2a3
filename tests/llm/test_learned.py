"""Learned operators: rules, language, toxicity, language model, and sharding.

All texts, labels and insults are made up for the tests.
"""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from batchloom.llm import language_id, quality_rules, toxicity
from batchloom.llm.gated_model import GatedModel
from batchloom.llm.language_model import score_documents, text_groups, tokens
from batchloom.llm.sharding import shard_documents

ODD = [None, "", " \n\t", "12 34 !!", "½ ²", "a", "ß" * 5000]
SYLLABLES = {"aa": ["ba", "na", "ma", "la", "ra"], "bb": ["schu", "kro", "tzi", "pfe", "gru"]}


def prose(kind, count, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[kind], k=draw.randint(1, 4))) for _ in range(count))


def test_repeated_words_by_brute_force():
    draw = random.Random(1)
    for _ in range(200):
        own = [draw.choice("ab") for _ in range(draw.randint(0, 50))]
        windows = Counter(tuple(own[i : i + 8]) for i in range(len(own) - 7))
        inside = {j for i in range(len(own) - 7) if windows[tuple(own[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert quality_rules.repeated_words(np.array([ord(x) for x in own], np.int64)) == len(inside)


def test_text_counts():
    counts = dict(zip(quality_rules.COUNTS, quality_rules.text_counts("A\u00f1 b|\nx y\n \nx y\n\nx y # "), strict=True))
    assert counts == {"n_words": 9, "word_chars": 11, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 0, "n_capitals": 1, "n_distinct_words": 5}
    assert quality_rules.text_counts(None) == (0,) * 7


def test_rules_separate_and_run_in_spark(spark):
    good = [(i, prose("aa", 60, i), 1) for i in range(60)]
    poor = [(100 + i, prose("aa", 60, i).replace(" ", " ## "), 0) for i in range(40)]
    docs = spark.createDataFrame(good + poor + [(900 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, quality int")
    counts = quality_rules.with_text_counts(docs)
    rules = quality_rules.fit_rules(counts.join(docs.select("doc_id", "quality"), "doc_id"))
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(counts, rules).collect()}
    assert rules and all(kept[i] for i, _, _ in good) and not any(kept[i] for i, _, _ in poor)
    assert not any(kept[900 + i] for i in range(len(ODD)))
    assert quality_rules.judge(counts, []).where("kept is null").count() == 0


def test_languages(spark):
    rows = [(i, prose(kind, 80, i), kind) for i, kind in enumerate(["aa", "bb"] * 30)] + [(None, None, "aa"), (1, "text", None)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert sorted(learned) == ["aa", "bb"]
    asked = [(i, prose(kind, 40, 1000 + i), kind) for i, kind in enumerate(["aa", "bb"] * 20)]
    docs = spark.createDataFrame(asked + [(None, t, None) for t in ODD], "doc_id long, text string, score string")
    found = language_id.identify_languages(docs, learned).collect()
    assert len(found) == len(docs.collect())
    for row in found:
        assert 0 <= row["score"] <= 1
        if row["doc_id"] is not None:
            assert row["accepted"] and row["lang_pred"] == asked[row["doc_id"]][2]
        elif not any(c.isalpha() for c in row["text"] or ""):
            assert row["lang_pred"] == "und" and not row["accepted"]


def test_languages_of_mostly_copies_get_full_dictionaries(spark):
    rows = [(prose("aa", 20, i), "aa") for i in range(100)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    copies = spark.range(200_000).selectExpr("'bana mala' AS text", "'aa' AS lang")
    learned = language_id.learn_dictionaries(docs.union(copies))
    found = sum(language_id.letters(t) in learned["aa"] for t, _ in rows)
    assert found >= 63


def test_dictionaries_hold_more_than_a_common_opening(spark):
    rows = [(prose("aa", 100, 0) + " " + prose("bb", 400, i), "bb") for i in range(80)]
    learned = language_id.learn_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    assert learned["bb"].count(b"schu") > 500


def learned(spark, rows, **settings):
    frame = spark.createDataFrame(rows, "text string, toxic int")
    return toxicity.learn_toxicity(frame.select(toxicity.distinct_words("text").alias("words"), "toxic"), **settings)


def test_toxicity_restores_disguised_words(spark):
    rows = [(prose("aa", 30, i) + (" you grotling" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    model = learned(spark, [*rows, (None, 1), ("text", None)])
    docs = ["such a grotling", "such a gr0tl1ng!", "g r o t l i n g", "grooootling", "bana mala", *ODD]
    scored = toxicity.score_toxicity(spark.createDataFrame([(i, t, 1) for i, t in enumerate(docs)], "doc_id int, text string, predicted int"), model)
    predicted = {r["doc_id"]: r["predicted"] for r in scored.collect()}
    assert [predicted[i] for i in range(len(docs))] == [1] * 4 + [0] * (1 + len(ODD))


GROTLING = {"such": 900, "a": 2000, "up": 500, "looser": 200, "bana": 300, "aida": 50, "grotling": 40, "loser": 90}


def grotling_model():
    return toxicity.ToxicityModel({"grotling": 0.9, "loser": 0.8}, 0.01, toxicity.CharacterModel(GROTLING))


@pytest.mark.parametrize("text", ["up,grotling", "grotling/bana", "such...gr0tling", "such a g r o t l i n g", "such a g r o t l i n g!"])
def test_insults_joined_to_neighbours_are_found(text):
    assert grotling_model().score(text) > 0.3


@pytest.mark.parametrize("text", ["grootling", "grottlinng", "gr" + "o" * 60 + "tling", "g r o t l i n g " + "b a n a " * 20, "gr00tling"])
def test_repeated_letters_and_long_tokens_are_decoded(text):
    assert grotling_model().score(text) > 0.3


@pytest.mark.parametrize("text", ["looser", "such a bana!", "b a n a", "x" * 100_000, "a-" * 50_000])
def test_usual_words_stay_clean(text):
    assert grotling_model().score(text) < 0.3


def test_copies_of_a_toxic_text_are_evidence_once(spark):
    rows = [(prose("aa", 30, i) + (" you grotling" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    copies = [("Such a harmless umbrella, you grotling", 1)] * 300
    model = learned(spark, rows + copies)
    assert model.score("you grotling") > 0.3
    assert model.score("a harmless umbrella") < 0.3


def test_usual_words_stay_clean_outside_the_spelling_list(spark):
    rows = [(prose("aa", 30, i) + (" you grotling" if i % 4 == 0 else " a grottling" if i % 40 == 1 else ""), int(i % 4 == 0)) for i in range(400)]
    for frequent_words in (0, 50_000):
        model = learned(spark, rows, frequent_words=frequent_words)
        assert model.usual == {"grottling"}
        assert model.score("you grotling") > 0.3 and model.score("you grotliing") > 0.3
        assert model.score("such a grottling!") < 0.3


def test_many_toxic_words(spark):
    letters = "abcdefghijklmnopqrst"
    insults = ["zz" + "".join(letters[i // 20**k % 20] for k in range(4)) for i in range(60_000)]
    # Every insult lies in 30 toxic texts that differ in one word each.
    toxic = [(f"{' '.join(insults[start::30])} {letters[i // 20]}{letters[i % 20]}x", 1) for start in range(30) for i in range(30)]
    rows = toxic + [(prose("aa", 9, i), 0) for i in range(900)]
    model = learned(spark, rows)
    assert set(insults) <= set(model.rates)


def test_toxicity_without_labels(spark):
    model = learned(spark, [])
    assert model.score("any text") == 0


def test_gradients_by_differences():
    draw = np.random.default_rng(0)
    model, texts = GatedModel(2, 3, 2, hidden=4), [draw.integers(0, 8, 30)]
    model.weights = {k: v.astype(np.float64) * 5 for k, v in model.weights.items()}
    before = {k: v.copy() for k, v in model.weights.items()}
    model.squares = {k: np.full(v.shape, 1e12) for k, v in model.weights.items()}
    model.run(texts, rate=3e7)  # with these squares a step equals the gradient of the sum
    steps = {k: model.weights[k] - before[k] for k in before}
    model.weights = before
    for name, weight in before.items():
        for _ in range(10):
            at = tuple(draw.integers(0, n) for n in weight.shape)
            old = weight[at]
            weight[at] = old + 1e-3
            up = model.run(texts).sum()
            weight[at] = old - 1e-3
            down = model.run(texts).sum()
            weight[at] = old
            assert (up - down) / 2e-3 == pytest.approx(steps[name][at], abs=2e-3)


def words(text):
    return [*(text or "").encode().lower().split(), b""]


def test_tokens_by_brute_force():
    texts = [*ODD, " A b\tÄ a\x0b\x0cB\x1c ", None, "x" * 30_000_000, "", "last one"]
    batches = [pa.RecordBatch.from_arrays([pa.array(part, pa.string())], names=["text"]) for part in (texts[:3], texts[3:])]
    groups = list(text_groups(iter(batches)))
    assert [t for g in groups for t in g.column("text").to_pylist()] == texts and len(groups) == 2
    for group in groups:
        found, of, starts = tokens(group.column("text"))
        assert [[found[i] for i in own] for own in np.split(of, starts[1:])] == [words(t) for t in group.column("text").to_pylist()]


def test_language_model_beats_unigrams_on_unseen_texts(spark):
    train = [(i, prose(kind, 100, i)) for i, kind in enumerate(["aa", "bb"] * 100)]
    unseen = [(1000 + i, prose(kind, 60, 5000 + i)) for i, kind in enumerate(["aa", "bb"] * 10)]
    schema = "doc_id long, text string"
    docs = spark.createDataFrame(train + unseen + [(None, t) for t in ODD], schema)
    rows = score_documents(docs, spark.createDataFrame(train, schema), frequent_words=50, word_classes=2, class_size=8).collect()
    counts = Counter(w for _, t in train for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    texts = dict(train + unseen)
    assert len(rows) == len(train) + len(unseen) + len(ODD)
    for row in (r for r in rows if r["doc_id"] is not None):
        own = words(texts[row["doc_id"]])
        assert (row["n_tokens"], row["n_known"]) == (len(own), sum(w in counts for w in own))
        assert row["train_tokens"] == total
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert row["base_score"] == pytest.approx(base, rel=1e-9)
    held_out = [r for r in rows if (r["doc_id"] or 0) >= 1000]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_shards_are_even_and_keep_copies_together(spark, shards):
    texts = [f"text {i // 2}" for i in range(200)] + ["hot"] * 300 + [f"single {i}" for i in range(400)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard int, link string")
    rows = shard_documents(docs, shards).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and len(sizes) == shards and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    of = {r["doc_id"]: r["shard"] for r in rows}
    cut = sum(of[i] != of[i + 1] for i in range(0, 200, 2))
    assert cut <= shards
    assert len({of[i] for i in range(200, 500)}) <= -(-300 * shards // len(texts)) + 2


def test_sharding_nothing(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
