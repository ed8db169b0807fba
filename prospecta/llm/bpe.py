"""BPE encoding and decoding with a byte-level vocabulary.

Each distinct word is merged on two short arrays that lie side by side: the
ids of its parts and the rank of every adjacent pair. The lowest rank is
found by a scan, the boundary inside that pair is deleted, and only the two
neighbouring ranks are looked up again. For the usual word of a few bytes
this is faster than any heap. Words beyond ``SCAN_BYTES`` use a heap, since
scans would take quadratic time there; the ids are the same.

Token ids are kept as binary values of little-endian unsigned 32-bit
integers, the form in which token files and digests use them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.pieces import PieceEncoder
from prospecta.llm.vocabulary import Vocabulary, byte_symbols, tokenizer_json

SCAN_BYTES = 256
NO_MERGE = 1 << 60


class WordMerger:
    """Merges the bytes of one word into token ids."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.byte_ids = [ids[c] for c in byte_symbols()]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.merged = [ids[a + b] for a, b in vocabulary.merges]

    def __call__(self, word: bytes) -> list[int]:
        parts = [self.byte_ids[b] for b in word]
        return self._scan(parts) if len(parts) <= SCAN_BYTES else self._heap(parts)

    def _scan(self, parts: list[int]) -> list[int]:
        rank = self.rank.get
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            parts[i] = self.merged[lowest]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NO_MERGE)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NO_MERGE)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        rank, end = self.rank.get, len(parts)
        following, previous = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank((a, b))) is not None]
        heapify(queue)
        while queue:
            lowest, i, a, b = heappop(queue)
            j = following[i]
            if j == end or parts[i] != a or parts[j] != b:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = self.merged[lowest], -1
            following[i] = following[j]
            if following[i] < end:
                previous[following[i]] = i
            for left in (previous[i], i):
                if left >= 0 and (right := following[left]) < end:
                    pair = parts[left], parts[right]
                    if (r := rank(pair)) is not None:
                        heappush(queue, (r, left, *pair))
        return [p for p in parts if p >= 0]


@lru_cache(2)
def _encoder(tokenizer: str) -> PieceEncoder:
    vocabulary = Vocabulary(tokenizer)
    merge = WordMerger(vocabulary)
    return PieceEncoder(lambda words: [merge(w) for w in words], vocabulary.special)


@lru_cache(2)
def _vocabulary(tokenizer: str) -> Vocabulary:
    return Vocabulary(tokenizer)


def id_arrays(encoder: PieceEncoder, texts: pa.Array) -> pa.Array:
    """One binary value of 32-bit ids per text."""
    values = [ids[offsets[i]:offsets[i + 1]].astype("<u4").tobytes()
              for _, ids, offsets in encoder.slices(texts) for i in range(len(offsets) - 1)]
    return pa.array(values, pa.binary())


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """Text of a sequence of ids; bytes that aren't UTF-8 become U+FFFD."""
    starts = vocabulary.token_bounds[ids]
    sizes = vocabulary.token_bounds[ids + 1] - starts
    ends = np.cumsum(sizes)
    take = np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())
    return vocabulary.token_bytes[take].tobytes().decode("utf-8", "replace")


def bpe_encode(text: Column, tokenizer: str) -> Column:
    """Token ids of a text column (binary, 4 bytes an id). NULL and empty
    texts give an empty value; ``tokenizer`` is the text of a tokenizer file."""
    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(tokenizer)
        return encoder.over(batches, lambda texts: id_arrays(encoder, texts))
    return encode(text)


def bpe_decode(ids: Column, tokenizer: str) -> Column:
    """Text of a column that ``bpe_encode`` made; NULL gives an empty text."""
    @F.arrow_udf("string")
    def decode(values: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(tokenizer)
        return pa.array([decode_ids(vocabulary, np.frombuffer(v.as_buffer() or b"", "<u4").astype(np.int64))
                         if v.is_valid else "" for v in values], pa.string())
    return decode(ids)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text decoded from them, one row per row of
    ``docs``; other columns of ``docs`` are left out."""
    coded = docs.select("doc_id", bpe_encode(F.col("text"), tokenizer).alias("ids"))
    return coded.withColumn("decoded", bpe_decode(F.col("ids"), tokenizer))


def document_token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document with digests of its ids and of the text
    decoded from them, to compare tokenizer versions or copies of a corpus."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    coded = encode_and_decode(docs, tokenizer_json(tokenizer_file))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
