"""Removal of repeated and nearly repeated lines across a corpus.

A line is dropped if an earlier line, in order of document and line number, is
equal to it or within ``MOST_EDITS`` edits of single characters. A few edits
turn a short line into another one, so lines of fewer than ``LEAST_CHARS``
characters only go if they are equal. Blank lines always stay.

Near-copies are found by segments. If a line is cut into one more segment than
edits are allowed, at least one segment survives the edits, shifted by no more
than their number. So each line is filed under its own segments and looks up
those substrings of its text that could be a segment of a line up to two
characters shorter. What shares an entry is verified by an edit distance that
keeps one band of its table in the bits of an integer.

An edit changes the counts of at most two characters, so lines whose character
counts differ by more aren't paired at all.

Each line is first compared with the earliest line under each of its entries.
That settles large groups of near-copies at a cost that grows with their size,
not its square; only lines left over meet all earlier ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from prospecta.llm.expressions import broadcast_if_small
from prospecta.llm.text_arrays import freeing
from prospecta.session import run_dir

MOST_EDITS = 2
LEAST_CHARS = 20
SEGMENTS = MOST_EDITS + 1
# A character that isn't white space, in the syntax of both Python and Java.
VISIBLE = r"[^\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Lines that a task files before it hands them on, so that it never holds those of many documents.
FILED_AT_ONCE = 4096
FILED = ("doc_id long, row_key long, number int, line long, letters_a long, letters_b long, "
         "own array<long>, others array<long>")


@lru_cache(1 << 12)
def _entries(length: int) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """``(start, end, seed)`` of a line's own segments, and of the substrings
    that may be a segment of another line. The seed tells segments of different
    places and line lengths apart."""
    own, others = [], []
    for indexed in range(length, length - MOST_EDITS - 1, -1):
        shift, start = length - indexed, 0
        for i in range(SEGMENTS):
            size = (indexed + i) // SEGMENTS
            seed = indexed * SEGMENTS + i
            if not shift:
                own.append((start, start + size, seed))
            left = MOST_EDITS - i
            for at in range(max(0, start - i, start + shift - left), min(length - size, start + i, start + shift + left) + 1):
                if shift or at != start:
                    others.append((at, at + size, seed))
            start += size
    return own, others


def _filed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh3_64_intdigest
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    visible = re.compile(VISIBLE).search
    columns: list[list] = [[] for _ in range(8)]
    for batch in batches:
        for doc_id, row_key, text in zip(*((value.as_py() for value in c) for c in batch.columns)):
            for number, line in enumerate((text or "").split("\n")):
                if not visible(line):
                    continue
                if len(columns[0]) == FILED_AT_ONCE:
                    yield _filed_batch(columns)
                    columns = [[] for _ in range(8)]
                raw = line.encode("utf-32-le")
                if len(line) < LEAST_CHARS:
                    for column, value in zip(columns, (doc_id, row_key, number, signed(digest(raw)), 0, 0, [], [])):
                        column.append(value)
                    continue
                own, others = _entries(len(line))
                letters = np.bincount(np.frombuffer(raw, "<u4") % 16, minlength=16).astype(np.uint8).view(np.int64)
                for column, value in zip(columns, (
                        doc_id, row_key, number, signed(digest(raw)), *letters.tolist(),
                        [signed(digest(raw[4 * s:4 * e], seed)) for s, e, seed in own],
                        [signed(digest(raw[4 * s:4 * e], seed)) for s, e, seed in others])):
                    column.append(value)
    yield _filed_batch(columns)


def _filed_batch(columns: list[list]) -> pa.RecordBatch:
    longs = pa.list_(pa.int64())
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), longs, longs)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["doc_id", "row_key", "number", "line", "letters_a", "letters_b", "own", "others"])


def within_edits(a: str, b: str, most: int = MOST_EDITS) -> bool:
    """Whether two strings are within ``most`` insertions, deletions or
    replacements. Bit d of ``reach[e]`` says that diagonal d of the table's
    band can be reached with e edits at the current row."""
    if abs(len(a) - len(b)) > most:
        return False
    start, end = 0, min(len(a), len(b))
    while start < end and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return len(a) + len(b) <= most
    width = 2 * most + 1
    full = (1 << width) - 1
    reach = [((1 << (e + 1)) - 1) << most & full for e in range(most + 1)]  # leading letters of b inserted
    where: dict[str, int] = {}
    for j, letter in enumerate(b):
        where[letter] = where.get(letter, 0) | 1 << (j + most)
    for i, letter in enumerate(a):
        # Bit d: letter i of a equals letter i + d - most of b.
        same = where.get(letter, 0) >> i & full
        new = [reach[0] & same]
        for e in range(1, most + 1):
            row = reach[e] & same | reach[e - 1] | reach[e - 1] >> 1  # equal, replaced, deleted from a
            new.append((row | new[e - 1] << 1) & full)                # inserted from b
        reach = new
        if not reach[most]:
            return False
    return bool(reach[most] >> (len(b) - len(a) + most) & 1)


@F.arrow_udf(BooleanType())
def _close(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([within_edits(x, y) for x, y in zip(a.to_pylist(), b.to_pylist())], pa.bool_())


def _similar_letters() -> Column:
    """Whether the counts of 16 groups of characters, a byte each, leave room
    for a near-copy. A count past 255 starts again, which only hides differences."""
    apart = F.lit(0)
    for column in ("letters_a", "letters_b"):
        for byte in range(8):
            a, b = (F.shiftrightunsigned(c, 8 * byte).bitwiseAND(255) for c in (column, f"earlier_{column}"))
            apart += F.least(F.abs(a - b), 256 - F.abs(a - b))
    return apart <= 2 * MOST_EDITS


def row_key() -> Column:
    """Key of a document row by its content."""
    return F.xxhash64("doc_id", "text")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_key`` and ``kept``: numbers of the lines that stay, blank ones
    left out, for each document that has any."""
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "line_dedup")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), "text")
    place = F.struct("doc_id", "number", "row_key")
    lines = written(
        texts.mapInArrow(lambda batches: freeing(_filed_lines(batches)), FILED)
             .groupBy("line").agg(F.min(place).alias("first"), F.any_value("letters_a").alias("letters_a"), F.any_value("letters_b").alias("letters_b"),
                                  F.any_value("own").alias("own"), F.any_value("others").alias("others")),
        "lines")
    # Dealt out by entry once; both the search for shared entries and the join with them read that.
    entries = (lines.select("line", F.explode("own").alias("entry"), F.lit(True).alias("filed"))
                    .unionByName(lines.select("line", F.explode("others").alias("entry"), F.lit(False).alias("filed")))
                    .repartition("entry"))
    shared = (entries.groupBy("entry").agg(F.min("line").alias("least"), F.max("line").alias("most"), F.max("filed").alias("any"))
                     .where("least < most and any").select("entry"))
    places = lines.select("line", "first", "letters_a", "letters_b")
    met = written(entries.join(shared, "entry").join(places, "line").distinct(), "met")

    def close(pairs: DataFrame, name: str) -> DataFrame:
        """Lines of ``pairs`` (``line``, ``earlier``) with a near-copy among the earlier."""
        pairs = written(pairs.distinct(), f"{name}_pairs")
        needed = written(pairs.select(F.explode(F.array("line", "earlier")).alias("line")).distinct().join(places, "line")
                              .select("line", "first.row_key", "first.number"), f"{name}_needed")
        content = written(texts.join(broadcast_if_small(needed, 24), "row_key")
                               .select("line", F.get(F.split("text", "\n"), F.col("number")).alias("content")).dropDuplicates(["line"]),
                          f"{name}_content")
        earlier = content.select(F.col("line").alias("earlier"), F.col("content").alias("other"))
        return written(pairs.join(content, "line").join(earlier, "earlier").where(_close("content", "other"))
                            .select("line").distinct(), f"{name}_close")

    front = met.groupBy("entry").agg(F.min(F.when(F.col("filed"), F.struct("first", "line"))).alias("filed_first"),
                                     F.min(F.when(~F.col("filed"), F.struct("first", "line"))).alias("other_first"))
    tops = met.join(front, "entry")
    near = close(
        tops.where("filed_first.first < first").select("line", F.col("filed_first.line").alias("earlier")).unionByName(
            tops.where("filed and other_first.first < first").select("line", F.col("other_first.line").alias("earlier"))), "first")
    left = met.join(near, "line", "left_anti")
    before = met.select("entry", F.col("line").alias("earlier"), F.col("first").alias("earlier_first"), F.col("filed").alias("earlier_filed"),
                        *[F.col(c).alias(f"earlier_{c}") for c in ("letters_a", "letters_b")])
    rest = close(left.join(before, (left["entry"] == before["entry"]) & _similar_letters()
                           & F.expr("earlier_first < first and (filed or earlier_filed)")).select("line", "earlier"), "rest")
    return (places.join(near.unionByName(rest), "line", "left_anti")
                  .groupBy("first.row_key").agg(F.collect_list("first.number").alias("kept")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and the columns
    ``_n_lines`` and ``_n_dropped``.

    Of equal lines the one in the lowest ``doc_id`` stays (NULL counts as
    lowest). Rows that are equal in id and text count as one document and keep
    the same lines. NULL texts stay NULL and have no lines.
    """
    kept = repeated_lines(docs)
    path = run_dir(docs.sparkSession, "line_dedup_kept")
    kept.write.parquet(path)
    kept = docs.sparkSession.read.parquet(path).select(F.col("row_key").alias("_key"), F.col("kept").alias("_kept"))
    numbered = docs.withColumn("_key", row_key()).join(broadcast_if_small(kept, 100), "_key", "left")
    lines = F.split("text", "\n")
    stay = F.filter(lines, lambda line, i: ~line.rlike(VISIBLE)
                    | F.coalesce(F.array_contains(F.col("_kept"), i), F.lit(False)))
    return (numbered.withColumn("_stay", stay).withColumn("_n_lines", F.coalesce(F.size(lines), F.lit(0)))
                    .withColumn("_n_dropped", F.when(F.col("text").isNull(), 0).otherwise(F.col("_n_lines") - F.size("_stay")))
                    .withColumn("text", F.array_join("_stay", "\n")).drop("_key", "_kept", "_stay"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without lines that an earlier document holds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", F.col("_n_lines").cast("long").alias("n_lines"),
                                            F.col("_n_dropped").cast("long").alias("n_dropped"))
