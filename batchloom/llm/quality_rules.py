"""Quality rules learned as a decision list over text statistics.

Statistics of every text are computed once. From labelled rows, sequential
covering learns rules that recognise poor texts: a rule grows by the threshold
condition with the highest information gain, is pruned on rows set aside, and the
rows it covers are removed before the next one. The rules are short conjunctions
that people can read, and they run as ordered Spark conditional expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchloom.llm.tables import map_batches

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words")
WINDOW = 8


def repeated_words(ids: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, the first included."""
    if len(ids) <= window:
        return 0
    factors = np.random.default_rng(11).integers(1, 1 << 62, window, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = (ids.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    places = len(ids) - window + 1
    keys = sum(mixed[i : i + places] * f for i, f in enumerate(factors))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = np.flatnonzero(times[which] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges)[:-1]))


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text counts as empty."""
    text = text or ""
    data = text.encode()
    words = data.split()
    distinct: dict[bytes, int] = {}
    ids = np.fromiter((distinct.setdefault(w, len(distinct)) for w in words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]

    def number(signs: bytes) -> int:
        return len(data) - len(data.translate(None, signs))

    return (
        len(words), len(text) - number(SPACE), number(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(ids), number(CAPITALS), len(distinct),
    )


def with_text_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the columns of ``COUNTS`` for every row."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = zip(*(text_counts(t.as_py()) for t in batch.column("text")), strict=True)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts)], names=["doc_id", *COUNTS])

    fields = ", ".join(f"{c} long" for c in COUNTS)
    return map_batches(texts, run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {fields}")


def features() -> dict[str, Column]:
    """Shares and means that rules may test; null where a text has no word."""

    def per_word(count: str) -> Column:
        return F.col(count) / F.nullif(F.col("n_words"), F.lit(0))

    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "repeated_share": per_word("n_repeat_words"),
        "capitals_per_word": per_word("n_capitals"),
        "distinct_share": per_word("n_distinct_words"),
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
    }


@dataclass(frozen=True)
class Condition:
    """``feature >= threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        return values >= self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(table.values())))
    return np.logical_and.reduce([np.ones(size, bool), *(c.holds(table[c.feature]) for c in rule)])


def _best_condition(table: dict[str, np.ndarray], poor: np.ndarray) -> Condition | None:
    """The condition with the highest information gain for poor rows."""
    base, best = np.log2(max(poor.mean(), 1e-9)), (1e-9, None)
    for name, values in table.items():
        for threshold in np.unique(np.nanquantile(values, np.linspace(0, 1, 65))) if np.isfinite(values).any() else ():
            for above in (True, False):
                condition = Condition(name, above, float(threshold))
                inside = condition.holds(values)
                hits = np.count_nonzero(poor & inside)
                if hits:
                    gain = hits * (np.log2(hits / np.count_nonzero(inside)) - base)
                    best = max(best, (gain, condition), key=lambda x: x[0])
    return best[1]


def learn_rules(
    table: dict[str, np.ndarray], poor: np.ndarray, min_precision: float = 0.9, min_rows: int = 5, max_conditions: int = 4, max_rules: int = 24
) -> list[Rule]:
    """Rules for ``poor`` rows, in the order in which they are to be tried.

    Two thirds of the rows grow a rule, the others prune it. Learning ends when
    a rule covers fewer than ``min_rows`` poor rows or less than
    ``min_precision`` of what it covers is poor.
    """
    grows = np.random.default_rng(3).random(len(poor)) < 2 / 3
    left, rules = np.ones(len(poor), bool), []
    while len(rules) < max_rules and np.count_nonzero(left & poor) >= min_rows:
        rule: Rule = ()
        while len(rule) < max_conditions:
            inside = left & grows & _covered(rule, table)
            if not inside.any() or poor[inside].all() or not poor[inside].any():
                break
            condition = _best_condition({k: v[inside] for k, v in table.items()}, poor[inside])
            if condition is None:
                break
            rule += (condition,)

        def worth(candidate: Rule) -> float:
            inside = left & ~grows & _covered(candidate, table)
            hits = np.count_nonzero(inside & poor)
            return (2 * hits - np.count_nonzero(inside)) / (np.count_nonzero(inside) + 1)

        rule = max((rule[:n] for n in range(len(rule), 0, -1)), key=worth, default=())
        inside = left & _covered(rule, table)
        hits = np.count_nonzero(inside & poor)
        if not rule or hits < min_rows or hits < min_precision * np.count_nonzero(inside):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def fit_rules(labelled: DataFrame, label_col: str = "quality", max_rows: int = 50_000) -> list[Rule]:
    """Learn rules from rows with ``COUNTS``, ``doc_id`` and a label (1 good, 0 poor).

    About ``max_rows`` rows, chosen by a hash of their id and counts, reach the
    driver; if there are no more than that, all do.
    """
    names = features()
    draw = F.pmod(F.xxhash64("doc_id", *COUNTS), F.lit(1 << 30))
    known = labelled.where(F.col(label_col).isNotNull()).withColumn("draw", draw)
    # The share is taken inside the tasks, so what they send doesn't grow with the table.
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.col("draw") < int(share * (1 << 30)))
    sample = chosen.select("draw", (F.col(label_col) == 0).alias("poor"), *[c.alias(n) for n, c in names.items()]).toPandas()
    if sample.empty:
        return []
    sample = sample.sort_values(["draw", *names], ignore_index=True)
    return learn_rules({n: sample[n].to_numpy(float) for n in names}, sample["poor"].to_numpy(bool))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the number of the first rule that holds, else null."""
    tests, chosen = features(), F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        holds = F.lit(True)
        for c in rule:
            holds &= (tests[c.feature] >= c.threshold) if c.above else (tests[c.feature] <= c.threshold)
        chosen = F.when(holds, F.lit(number)).otherwise(chosen)
    return chosen


def judge(counts: DataFrame, rules: list[Rule], min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the first rule met) and ``kept`` to ``counts``.

    A text fails the base test if it has fewer than ``min_words`` words or if
    over ``max_repeated_percent`` of its words lie in repeated windows. Texts
    that pass are kept unless a rule holds.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return counts.withColumns({"base_failed": failed, "rule": verdict(rules)}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
