"""Token ids on disk as directly addressable codes.

Ids are cut into 8-bit chunks. The first level holds the lowest chunk of
every id, the next level the second chunk of those ids that need one, and so
on. A bitmap per level says which ids go on, and a directory of counts for
every 512 bits turns "position in this level" into "position in the next".
Any single token is therefore read with one look-up per level, without
decoding its neighbours, and frequent small ids take one byte.

A table of token files is a folder of Parquet files. Each row is a segment:
consecutive whole documents of about ``SEGMENT_TOKENS`` tokens with their
ids, bounds and levels. Segments are in ascending order of ``doc_id``, and
``first_token`` counts from the start of the segment's own file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prospecta.llm.pieces import PieceEncoder
from prospecta.llm.vocabulary import byte_symbols, tokenizer_json
from prospecta.session import run_dir

SEGMENT_TOKENS = 1 << 20
END_ID = 2
RANK_BITS = 512

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([("file", pa.int32()), ("first_token", pa.int64()), ("n_tokens", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("doc_bounds", pa.list_(pa.int64())),
                     ("levels", pa.list_(LEVEL))])
SEGMENT_DDL = ("file int, first_token long, n_tokens long, doc_ids array<long>, doc_bounds array<long>, "
               "levels array<struct<chunks: binary, more: binary, ranks: binary>>")


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of a sequence of unsigned 32-bit ids."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.int64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(more) else counts
        going_on = bool(more.any())
        levels.append({"chunks": (rest & 0xFF).astype(np.uint8).tobytes(),
                       "more": bits.tobytes() if going_on else b"",
                       "ranks": ranks.astype("<u4").tobytes() if going_on else b""})
        if not going_on:
            return levels
        rest = rest[more] >> 8


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        if level["more"]:
            more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little")
            chunks[more.astype(bool)] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id, read without decoding any other."""
    value = 0
    for depth, level in enumerate(levels):
        value |= level["chunks"][position] << (8 * depth)
        more = level["more"]
        if not more or not more[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_BITS
        before = int.from_bytes(more[block * RANK_BITS // 8:position // 8 + 1], "little")
        before &= (1 << (position - block * RANK_BITS)) - 1
        position = int.from_bytes(level["ranks"][4 * block:4 * block + 4], "little") + before.bit_count()
    return value


@lru_cache(2)
def _library_encoder(tokenizer: str) -> PieceEncoder:
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_str(tokenizer)
    model = loaded.model
    symbols = dict(enumerate(byte_symbols()))
    special = {t.content: i for i, t in loaded.get_added_tokens_decoder().items()}
    return PieceEncoder(
        lambda pieces: [[t.id for t in model.tokenize(p.decode("latin-1").translate(symbols))] for p in pieces],
        special)


def _segments(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    file, written = TaskContext.get().partitionId(), 0
    doc_ids: list[int | None] = []
    parts: list[np.ndarray] = []
    sizes: list[int] = []

    def segment() -> pa.RecordBatch:
        n = sum(sizes)
        row = {"file": file, "first_token": written, "n_tokens": n, "doc_ids": doc_ids,
               "doc_bounds": [0, *np.cumsum(sizes).tolist()], "levels": pack(np.concatenate(parts))}
        return pa.RecordBatch.from_pylist([row], SEGMENT)

    for batch in batches:
        ids_of = batch.column(0).to_pylist()
        for row, ids, offsets in _library_encoder(tokenizer).slices(batch.column(1)):
            for i in range(len(offsets) - 1):
                doc_ids.append(ids_of[row + i])
                parts += [ids[offsets[i]:offsets[i + 1]], np.array([end_id], np.uint32)]
                sizes.append(int(offsets[i + 1] - offsets[i]) + 1)
            if sum(sizes) >= SEGMENT_TOKENS:
                yield segment()
                written += sum(sizes)
                doc_ids, parts, sizes = [], [], []
    if sizes:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``; NULL text is empty),
    end each document with ``end_id`` and write token files to ``path``.

    Documents are in ascending order of ``doc_id``, NULL first; rows that
    share an id are ordered by text and all kept. Ranges of ids make the files,
    so no step sorts or holds the whole corpus.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    (ordered.sortWithinPartitions("doc_id", "text")
            .mapInArrow(lambda batches: _segments(batches, tokenizer, end_id), SEGMENT_DDL)
            .write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ids, bounds = unpack(one["levels"]), np.array(one["doc_bounds"])
            yield pa.RecordBatch.from_arrays([
                pa.array(one["doc_ids"], pa.int64()),
                pa.array(bounds[:-1] + one["first_token"]),
                pa.array([ids[s:e].astype("<u4").tobytes() for s, e in zip(bounds[:-1], bounds[1:])], pa.binary()),
            ], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids``
    (binary, 4 bytes an id) of every document in the token files at ``path``."""
    segments = spark.read.parquet(path)
    # One row per file: the running total over files needs no more than that.
    totals = segments.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
    placed = (segments.join(F.broadcast(starts), "file")
                      .withColumn("first_token", F.col("first_token") + F.col("file_start"))
                      .select("first_token", "doc_ids", "doc_bounds", "levels"))
    return placed.mapInArrow(_documents, "doc_id long, start long, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files under the shared folder, read them
    back, and return each document's place, length and checksum."""
    path = run_dir(spark, "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_json(tokenizer_file))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
