"""Language identification by compression.

Each language is represented by a zstandard dictionary made of raw text in that
language. A text is compressed once with every dictionary, and the language
whose dictionary gives the fewest bytes wins: shared syllables and words become
short references. The margin over the second language says how sure that is.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches

#: Predicted for texts without a letter.
UNDETERMINED = "und"
#: Bytes that are compressed at once, so that a long text can't serve as its own dictionary.
BLOCK_BYTES = 4096

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """Lower-case words of the text, without digits and signs."""
    return _NO_LETTERS.sub(" ", text.lower()).strip().encode()


def learn_dictionaries(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", samples: int = 64, sample_chars: int = 512
) -> dict[str, bytes]:
    """A raw-content dictionary for every language of ``labelled``.

    It is made of one part each of ``samples`` texts per language. Their hashes
    choose the texts and the place of the part, as many texts may open alike. At
    most ``samples * sample_chars`` characters per language reach the driver
    whatever the size of the table. Rows without text or language are left out.
    """
    known = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    known = known.withColumn("draw", F.xxhash64("text"))
    # Copies count once here, as only one of them is taken below.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("draw").alias("texts"))
    # About eight times as many as needed pass by hash; the exact number is taken of those.
    share = F.pmod("draw", F.lit(1 << 20)) * F.col("texts") < F.lit(8 * samples << 20)
    # Other bits of the hash than those above choose where in the text its part starts.
    starts = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    part = F.substring("text", (F.pmod(F.shiftright("draw", 20), starts) + 1).cast("int"), F.lit(sample_chars))
    draw = known.join(F.broadcast(sizes), "lang").where(share).select("lang", "draw", part.alias("text"))
    few = draw.dropDuplicates(["lang", "draw"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    chosen = few.withColumn("place", place).where(F.col("place") <= samples).collect()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(chosen, key=lambda r: (r["lang"], r["place"])):
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: joined for lang, parts in texts.items() if len(joined := b" ".join(parts)) >= 8}


@lru_cache(maxsize=64)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=3, search_log=4, hash_log=14, chain_log=14, window_log=15,
        write_content_size=False, write_checksum=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters)


def identify(text: str | None, dictionaries: dict[str, bytes], min_margin: float) -> tuple[str, float]:
    """The language and a score from 0 to 1, which is 0.5 at ``min_margin``.

    The margin is the share of bytes that the best dictionary saves against the
    second best. Ties go to the first language in alphabetical order.
    """
    data = letters(text or "")
    if not dictionaries or not any(map(str.isalpha, text or "")):  # signs such as ½ pass as parts of words
        return UNDETERMINED, 0.0
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = {lang: sum(len(_compressor(d).compress(b)) for b in blocks) for lang, d in sorted(dictionaries.items())}
    best, *others = sorted(sizes, key=sizes.get)
    margin = 1 - sizes[best] / sizes[others[0]] if others else 1.0
    return best, 1 - 2 ** (-margin / min_margin)


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.004, text_col: str = "text"
) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``accepted`` in place of any columns so named.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter. A prediction is accepted if its margin is at least ``min_margin``.
    """
    added = ("lang_pred", "score", "accepted")
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [identify(t.as_py(), shared.value, min_margin) for t in batch.column(text_col)]
        langs, scores = pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())
        accepted = pa.array([lang != UNDETERMINED and score >= 0.5 for lang, score in found])
        return pa.RecordBatch.from_arrays([*batch.columns, langs, scores, accepted], names=[*batch.schema.names, *added])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return map_batches(kept, run, f"{fields}, lang_pred string, score double, accepted boolean")
