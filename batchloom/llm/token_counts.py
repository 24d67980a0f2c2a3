"""Word-piece token counts in linear time, without building the pieces.

Greedy longest-match splitting usually starts over after each piece. Here the
vocabulary is a trie whose nodes know where to go on when no longer piece fits
(the failure link) and how many pieces are then complete. One pass over the bytes
of a word gives its number of pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words are runs of letters, marks and digits; every other visible character stands alone.
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")
#: Words whose counts a task remembers.
REMEMBERED = 300_000


class PieceCounter:
    """Counts greedy longest-match pieces of words.

    ``pieces`` that open a word begin with ``marker``; the others go on inside
    it. A word that can't be split counts as one unknown piece.
    """

    def __init__(self, pieces: Iterable[bytes], marker: bytes = b" "):
        self.marker = marker
        self.edges: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in self.edges[node]:
                    self.edges[node][byte] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                node = self.edges[node][byte]
            ends[node] = node != 0
        # fail[n]: the node of what is left once the longest pieces are taken off; popped[n]: how many those are.
        self.fail: list[int] = [-1] * len(self.edges)
        self.popped: list[int] = [0] * len(self.edges)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in self.edges[parent].items():
                if ends[node]:
                    self.fail[node], self.popped[node] = 0, 1
                else:
                    at, taken = self.fail[parent], self.popped[parent]
                    while at >= 0 and byte not in self.edges[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[node], self.popped[node] = self.edges[at][byte], taken
                queue.append(node)

    def count(self, word: str) -> int:
        """The number of pieces of ``word``; 0 for an empty one."""
        if not word:
            return 0
        node, count, edges, fail, popped = 0, 0, self.edges, self.fail, self.popped
        for byte in self.marker + word.encode():
            while byte not in edges[node]:
                count += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
                if node == 0 and byte not in edges[0]:
                    return 1
            node = edges[node][byte]
        while node > 0:
            count += popped[node]
            node = fail[node]
        return count if node == 0 else 1


@lru_cache(maxsize=4)
def _counter(pieces: tuple[bytes, ...], marker: bytes) -> PieceCounter:
    return PieceCounter(pieces, marker)


class _Remembered(dict):
    def __init__(self, counter: PieceCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = count = self.counter.count(word)
        return count


def token_counts(docs: DataFrame, pieces: Iterable[bytes], marker: bytes = b" ", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row; a null or empty text has none of either."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def run(batches):
        known = _Remembered(_counter(shared.value, marker))
        for batch in batches:
            words = [WORD.findall(t.as_py() or "") for t in batch.column("text")]
            columns = [[len(w) for w in words], [sum(map(known.__getitem__, w)) for w in words]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], names=["doc_id", "n_words", "n_tokens"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")
