"""The registered corpus queries on a small folder: folds, columns and digests. All rows are made up."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from batchloom.llm import queries

SYLLABLES = {"aa": ["bano", "miru", "telva", "sado", "vike", "lumi", "caro"], "bb": ["schu", "kro", "tzi", "pfe", "gru", "ach", "nd"]}


def prose(kind, seed, count=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[kind], k=draw.randint(1, 4))) for _ in range(count))


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


TEXTS = {i: prose(kind, i) + (" you grotling" if i % 5 == 0 else "") for i, kind in enumerate(["aa", "bb"] * 120)}
TEXTS |= {1000: None, 1001: "", 1002: "12 !!", 1003: TEXTS[7], 1004: TEXTS[7].replace(" ", "  ")}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None if i >= 1000 else ("aa", "bb")[i % 2]) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{path}/documents.parquet")
    marks = [(i, 1, int(i % 5 == 0)) for i in range(240)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(query, spark, folder, columns):
    found = query(spark, folder)
    assert found.columns[: len(columns)] == columns
    by_id = {r["doc_id"]: r for r in found.collect()}
    assert by_id.keys() == TEXTS.keys()
    return by_id


def with_hidden_labels(spark, folder, tmp_path, hidden):
    """The same tables, but with wrong labels and languages for the documents for which ``hidden`` holds."""
    docs = [(i, t, "zz" if hidden(i) else None if i >= 1000 else ("aa", "bb")[i % 2]) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, 1, int(i % 5 == 0) ^ int(hidden(i))) for i in range(240)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_toxicity_learns_from_its_fold_alone(spark, folder, tmp_path):
    columns = ["doc_id", "held_out", "score", "predicted"]
    found = rows(queries.toxicity_scores, spark, folder, columns)
    assert all(r["held_out"] == (remainder(i, 4) == 2) and r["predicted"] == int(r["score"] >= 0.3) for i, r in found.items())
    assert all(found[i]["predicted"] == int(i % 5 == 0) for i in range(240))
    other = with_hidden_labels(spark, folder, tmp_path, lambda i: remainder(i, 4) == 2)
    assert rows(queries.toxicity_scores, spark, other, columns) == found


def test_languages_are_learned_from_their_fold_alone(spark, folder, tmp_path):
    columns = ["doc_id", "held_out", "lang_pred", "score"]
    found = rows(queries.predicted_languages, spark, folder, columns)
    assert all(r["held_out"] == (remainder(i, 3) == 1) and 0 <= r["score"] <= 1 for i, r in found.items())
    assert all(found[i]["lang_pred"] == ("aa", "bb")[i % 2] for i in range(240))
    assert {found[i]["lang_pred"] for i in (1000, 1001, 1002)} == {"und"}
    other = with_hidden_labels(spark, folder, tmp_path, lambda i: remainder(i, 3) == 1)
    assert rows(queries.predicted_languages, spark, other, columns) == found


def test_language_model_counts_its_fold_alone(spark, folder):
    found = rows(queries.language_model_scores, spark, folder, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    words = {i: [*(t or "").lower().split(), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, own in words.items() if remainder(i, 5) != 1 for w in own)
    total = sum(counts.values())
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (remainder(i, 5) == 1, len(words[i]), sum(w in counts for w in words[i]), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


def test_exact_and_near_groups(spark, folder):
    exact = rows(queries.exact_duplicate_groups, spark, folder, ["doc_id", "keep_id", "group_size", "kept", "text_sha256"])
    assert [tuple(exact[i])[1:4] for i in (7, 1003, 1004, 1001)] == [(7, 3, True), (7, 3, False), (7, 3, False), (1000, 2, False)]
    assert exact[1004]["text_sha256"] == hashlib.sha256(TEXTS[7].encode()).hexdigest()
    near = rows(queries.near_duplicate_groups, spark, folder, ["doc_id", "fingerprint", "component_id"])
    assert near[1004]["component_id"] == near[7]["component_id"] and near[1000]["fingerprint"] == "0" * 16


def test_shards_quality_and_bytes(spark, folder):
    shards = rows(queries.balanced_shards, spark, folder, ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    assert all((r["size"], r["text_crc32"]) == (len((TEXTS[i] or "").encode()) + 1, zlib.crc32((TEXTS[i] or "").encode())) for i, r in shards.items())
    sizes = Counter(r["shard"] for r in shards.values())
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1 and {r["law"] for r in shards.values()} == {"rows"}
    verdicts = queries.quality_verdicts(spark, folder).select("doc_id", "n_words", "base_failed", "kept").collect()
    assert all(r["base_failed"] == (r["n_words"] < 20) and r["kept"] <= (not r["base_failed"]) for r in verdicts)
    coded = rows(queries.byte_bpe_round_trip, spark, folder, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    assert all(r["decoded_sha256"] == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest() for i, r in coded.items())
    packed = queries.packed_sequences(spark, folder).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in packed} == {i: r["n_tokens"] + 1 for i, r in coded.items()}


def test_middle_cuts(spark, folder):
    found = rows(queries.middle_cuts, spark, folder, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])
    assert all(r["restored_sha256"] == hashlib.sha256((TEXTS[i] or "").encode()).hexdigest() for i, r in found.items())
    assert found[1000]["form"] == "plain" and {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_archived_pages(spark, tmp_path):
    html = {3: "<p>page</p>" * 20, 5: "<p>page</p>" * 20, 6: "short", 7: "short", 8: None}
    spark.createDataFrame([(i, f"http://a/{i}", t) for i, t in html.items()], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, str(tmp_path)).collect()}
    digest = {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in html.items()}
    assert found == {i: (len(t or ""), digest[i], "revisit" if i == 5 else "response", 3 if i == 5 else None) for i, t in html.items()}
