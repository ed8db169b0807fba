"""Token counts by longest match, without building tokens.

A word-piece tokenizer takes the longest vocabulary entry that begins a word,
then the longest that begins the rest, and so on. Here a trie of the
vocabulary gets a failure link at every node: the node that holds what is
left after the pieces found so far are taken off, and how many pieces those
are. Both are computed once, so a word is counted in one pass over its bytes,
however often the longest match has to be given up.

Words are those of a byte-level vocabulary (with the space before them), and
its single bytes make sure that every word can be cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.pieces import PieceEncoder
from prospecta.llm.vocabulary import Vocabulary, tokenizer_json, to_bytes

ROOT, NOWHERE = 0, -1


class PieceCounter:
    """Counts the pieces of a word over a fixed vocabulary of byte strings."""

    def __init__(self, vocabulary: list[bytes]):
        self.child: dict[tuple[int, int], int] = {}
        arcs: list[tuple[int, int, int]] = []
        entry = [False]
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                following = self.child.get((node, byte))
                if following is None:
                    following = self.child[node, byte] = len(entry)
                    arcs.append((node, byte, following))
                    entry.append(False)
                node = following
            entry[node] = node != ROOT
        self.link, self.popped = [NOWHERE] * len(entry), [0] * len(entry)
        level, depth = {ROOT: 0}, []
        for parent, byte, node in arcs:  # parents come before their children
            level[node] = level[parent] + 1
            depth.append((level[node], parent, byte, node))
        for _, parent, byte, node in sorted(depth):
            if entry[node]:
                self.link[node], self.popped[node] = ROOT, 1
                continue
            at, count = self.link[parent], self.popped[parent]
            while at != NOWHERE and (at, byte) not in self.child:
                at, count = self.link[at], count + self.popped[at]
            if at != NOWHERE:
                self.link[node], self.popped[node] = self.child[at, byte], count

    def __call__(self, word: bytes) -> int:
        """Pieces of ``word``; a word that the vocabulary can't spell is one."""
        node, count = ROOT, 0
        child, link, popped = self.child, self.link, self.popped
        for byte in word:
            while (following := child.get((node, byte))) is None:
                count += popped[node]
                node = link[node]
                if node == NOWHERE:
                    return 1
            node = following
        while node != ROOT:
            count += popped[node]
            node = link[node]
            if node == NOWHERE:
                return 1
        return count


@lru_cache(2)
def _counter(tokenizer: str) -> PieceEncoder:
    vocabulary = Vocabulary(tokenizer)
    count = PieceCounter([to_bytes(token) for token in vocabulary.ids])
    return PieceEncoder(lambda words: [[count(w)] for w in words], dict.fromkeys(vocabulary.special, 1))


def count_pieces(text: Column, tokenizer: str) -> Column:
    """Longest-match token count of a text column; 0 for NULL and empty texts.
    A special string of the vocabulary counts as one token."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)

        def totals(texts: pa.Array) -> pa.Array:
            found = [np.zeros(0, np.int64)]
            for _, counts, offsets in counter.slices(texts):
                sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                found.append(sums[offsets[1:]] - sums[offsets[:-1]])
            return pa.array(np.concatenate(found))
        return counter.over(batches, totals)
    return count(text)


def document_piece_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Longest-match token count of every document, for budgets and batching."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", count_pieces(F.col("text"), tokenizer_json(tokenizer_file)).alias("n_tokens"))
