"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct five-word shingles have a
Jaccard similarity of 0.75 or more. The join finds every such link that
matters for the groups of linked documents, without comparing all pairs:

1. Shingles get one global order, rarest first. Two similar but unequal sets
   then share at least three shingles among the first quarter of each and two
   more (their prefixes).
2. Documents with equal sets are one class, and classes with equal prefix and
   size are one group. Only groups enter the index of prefix shingles.
3. Every group is first compared with a few well-connected groups that it
   shares many prefix shingles with. Verified links join most near-copies into components.
4. Group pairs that share three prefix shingles, pass the bounds on size, position
   and parity and aren't in one component yet are expanded to their members and
   verified. A pair inside a component can't change the result and is never built.

The parity of a set is a row of bits, each telling whether an odd number of
shingles falls on it. A shingle that only one of two sets has flips one bit, so
sets differ by at least as many shingles as their parities by bits.

The order comes from a table of ``FREQUENCY_SLOTS`` counts over the shingles
of all documents. Its size is fixed; any order gives the same result, and a
better one gives fewer candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.expressions import broadcast_if_small
from prospecta.llm.text_arrays import ASCII_LOWER, SPACE, freeing, mix, span_hashes, text_slices, window_hashes, word_spans
from prospecta.operators.graph import connected_components
from prospecta.session import run_dir

SHINGLE_WORDS = 5
# Documents link when SIMILAR[1] * intersection >= SIMILAR[0] * union.
SIMILAR = (75, 100)
FREQUENCY_SLOTS = 1 << 18
# Prefix shingles that similar sets share at least. Sets too small for three
# common shingles are similar only if they are equal.
SHARED = 3
# Words of 64 bits in the parity of a set.
PARITY_WORDS = 16
# Well-connected groups that each group is compared with first.
LEADERS = 4


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text. Words are runs of
    non-blank characters with A-Z in lower case; a text of fewer than five
    words is one shingle, and one without words has none."""
    for _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets, ~SPACE)
        words = span_hashes(ASCII_LOWER[data], starts, ends)
        windows = window_hashes(words, SHINGLE_WORDS)
        for low, high in zip(first[:-1], first[1:]):
            if high - low >= SHINGLE_WORDS:
                yield np.unique(windows[low:high - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[low:high], high - low) if high > low else words[:0]


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FREQUENCY_SLOTS, np.int64)
    for batch in batches:
        for shingles in shingle_sets(batch.column(0)):
            np.add.at(counts, (shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64), 1)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], ["slot", "n"])


def shingle_frequency(docs: DataFrame) -> np.ndarray:
    """Frequency class (0 to 127) of every slot: eight classes a doubling
    above the median slot."""
    counts = np.ones(FREQUENCY_SLOTS)
    rows = docs.select("text").mapInArrow(lambda batches: freeing(_slot_counts(batches)), "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toArrow()
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return np.clip(8 * np.log2(counts / np.median(counts)), 0, 127).astype(np.uint8)


def _key(values: np.ndarray, n: int) -> int:
    """One hash of a sorted array and a number."""
    with np.errstate(over="ignore"):
        places = np.arange(1, len(values) + 1, dtype=np.uint64)
        return int(mix(np.array([mix(values ^ mix(places)).sum() + np.uint64(n)], np.uint64)).view(np.int64)[0])


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Bits on which an odd number of shingles fall."""
    bits = 64 * PARITY_WORDS
    counts = np.bincount((shingles >> np.uint64(20)).astype(np.int64) % bits, minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, groups, prefixes, parities = [], [], [], [], []
        for shingles in shingle_sets(batch.column(2)):
            n = len(shingles)
            order = frequency[(shingles % np.uint64(FREQUENCY_SLOTS)).astype(np.int64)].astype(np.uint64)
            ranked = np.sort(order << np.uint64(56) | shingles >> np.uint64(8))
            prefix = ranked[:n - -(-SIMILAR[0] * n // SIMILAR[1]) + SHARED] if n else ranked
            sizes.append(n)
            sets.append(_key(shingles, n) if n else None)
            groups.append(_key(prefix, n) if n else None)
            prefixes.append(prefix.view(np.int64))
            parities.append(_parity(shingles))
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
             pa.array(groups, pa.int64()),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(prefixes) if prefixes else [], pa.int64())),
             pa.array(parities, pa.list_(pa.int64()))],
            ["doc_id", "row_key", "n_shingles", "set_key", "group_key", "prefix", "parity"])


def _matching_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sets = [], []
        for wanted, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1))):
            if len(shingles) and _key(shingles, len(shingles)) == wanted:
                keys.append(wanted)
                sets.append(shingles.view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                         ["set_key", "shingles"])


def _may_be_similar() -> Column:
    """Whether sets ``a`` and ``b`` can be similar, by the least number of
    shingles that only one of them has. Sets without a parity pass."""
    differ = sum(F.bit_count(F.get("parity_a", F.lit(i)).bitwiseXOR(F.get("parity_b", F.lit(i)))) for i in range(PARITY_WORDS))
    least = F.greatest(differ, F.abs(F.col("n_a") - F.col("n_b")))
    return sum(SIMILAR) * least <= (SIMILAR[1] - SIMILAR[0]) * (F.col("n_a") + F.col("n_b"))


class _Run:
    """Tables of one run in the shared folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.path = spark, run_dir(spark, "shingle_join")

    def write(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.path}/{name}")
        return self.spark.read.parquet(f"{self.path}/{name}")


def _verified(run: _Run, docs: DataFrame, classes: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
    """Those pairs of classes (``x``, ``y``) whose sets are similar enough.
    The sets are made again from the texts, so they are never stored, and only
    for pairs that their sizes and parities don't rule out."""
    bounds = {side: classes.select(F.col("set_key").alias(key), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"parity_{side}"))
              for key, side in (("x", "a"), ("y", "b"))}
    pairs = run.write(pairs.distinct().join(bounds["a"], "x").join(bounds["b"], "y").where(_may_be_similar()).select("x", "y"),
                      f"{name}_pairs")
    ends = pairs.select(F.explode(F.array("x", "y")).alias("set_key")).distinct()
    needed = run.write(ends.join(classes, "set_key").select("set_key", "first.row_key"), f"{name}_needed")
    needed = broadcast_if_small(needed, 16)
    sets = (docs.join(needed, "row_key").select("set_key", "text")
                .mapInArrow(lambda batches: freeing(_matching_sets(batches)), "set_key long, shingles array<long>"))
    x = sets.select(F.col("set_key").alias("x"), F.col("shingles").alias("x_set"))
    y = sets.select(F.col("set_key").alias("y"), F.col("shingles").alias("y_set"))
    both = F.size(F.array_intersect("x_set", "y_set"))
    either = F.size("x_set") + F.size("y_set") - both
    links = (pairs.join(x, "x").join(y, "y").where(SIMILAR[1] * both >= SIMILAR[0] * either).select("x", "y"))
    return run.write(links.distinct(), f"{name}_links")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles``, ``component_id`` and ``is_first``
    of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links,
    the row's own included, and ``is_first`` marks the row it comes from.
    A row without words links with nothing. Rows that share a ``doc_id`` are
    separate rows, unless their texts are equal too. A NULL ``doc_id`` counts
    only where the whole group has no other. ``row_key`` is the hash of both.
    """
    run = _Run(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), "text")
    frequency = shingle_frequency(docs)
    signatures = run.write(docs.mapInArrow(
        lambda batches: freeing(_signatures(batches, frequency)),
        "doc_id long, row_key long, n_shingles long, set_key long, group_key long, prefix array<long>, parity array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "signatures")
    filled = signatures.where("n_shingles > 0")
    first = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    classes = run.write(filled.groupBy("set_key", "group_key").agg(F.min(first).alias("first"), F.min("parity").alias("parity"), F.min("n_shingles").alias("n")),
                        "classes")
    groups = classes.groupBy("group_key").agg(F.min("set_key").alias("first_set"))
    # A group of several sets has no parity, and its pairs pass that bound.
    parities = classes.groupBy("group_key").agg(F.when(F.count("*") == 1, F.min("parity")).alias("parity"))

    # Rows of the index: a group, by one of its documents, and the place of one of its prefix shingles.
    speakers = run.write(filled.groupBy("group_key").agg(F.min("row").alias("row")).select("row"), "speakers")
    index = (filled.join(broadcast_if_small(speakers, 16), "row")
                   .select("group_key", F.col("n_shingles").alias("n"), F.posexplode("prefix").alias("place", "shingle")))
    shared = run.write(index.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "shared")
    postings = run.write(index.join(broadcast_if_small(shared, 16), "shingle"), "postings")

    # First each group against the most connected groups that it shares shingles with: the text
    # that many copies were made from is closer to each of them than they are to each other.
    # A group's classes are compared with its first.
    weight = postings.groupBy("group_key").agg(F.sum("holders").alias("weight"))
    team = F.pmod("group_key", F.lit(LEADERS)).alias("team")
    leader = (postings.join(weight, "group_key").groupBy("shingle", team)
                      .agg(F.max(F.struct("weight", "group_key")).alias("top"))
                      .select("shingle", "team", F.col("top.group_key").alias("leader")))
    best = (postings.join(leader, "shingle").where("group_key <> leader")
                    .groupBy("group_key", "leader", "team").agg(F.count("*").alias("common")).where(F.col("common") >= SHARED)
                    .groupBy("group_key", "team").agg(F.max(F.struct("common", "leader")).alias("best"))
                    .select("group_key", "best.leader"))
    leaders = groups.select(F.col("group_key").alias("leader"), F.col("first_set").alias("y"))
    across = best.join(groups, "group_key").join(leaders, "leader").select(F.col("first_set").alias("x"), "y")
    within = (classes.join(groups, "group_key").where("set_key <> first_set")
                     .select(F.col("set_key").alias("x"), F.col("first_set").alias("y")))
    links = _verified(run, docs, classes, across.unionByName(within), "first")
    linked = connected_components(links, "x", "y")
    placed = run.write(classes.drop("parity", "n").join(linked.withColumnRenamed("node", "set_key"), "set_key", "left")
                              .withColumn("component", F.coalesce("component", "set_key")), "placed")

    # Then all pairs that lie in different components.
    cells = placed.select("group_key", "component").distinct()
    spread = postings.join(cells, "group_key").select("shingle", "group_key", "n", "place", "component")
    # Shingles that the same cells hold say the same about them, so they count as one of their number.
    holders = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("group_key", "component")))
    mixed = (spread.groupBy("shingle").agg(F.min("component").alias("main"), F.max("component").alias("last"), holders.alias("holders"))
                   .where("main < last").select("shingle", "main", "holders"))
    open_rows = run.write(spread.join(mixed, "shingle").groupBy("holders", "main", "group_key", "component", "n")
                                .agg(F.min("place").alias("place"), F.count("*").alias("shared"))
                                .join(parities, "group_key"), "open")
    sides = ("group_key", "n", "place", "component", "parity")
    a = open_rows.where("component <> main").select("holders", "shared", *[F.col(c).alias(f"{c}_a") for c in sides])
    b = open_rows.select("holders", "main", *[F.col(c).alias(f"{c}_b") for c in sides])
    # What can still be common from the third shared shingle on must do.
    enough = F.expr(f"{sum(SIMILAR)} * ({SHARED - 1} + least(n_a - place_a, n_b - place_b)) >= {SIMILAR[0]} * (n_a + n_b)")
    pairs = (a.join(b, (a["holders"] == b["holders"]) & enough & _may_be_similar()
                    & ((F.col("component_b") == F.col("main")) | (F.col("component_a") < F.col("component_b"))))
              .select("shared", *[pick(*[F.struct(F.col(f"component_{s}").alias("component"), F.col(f"group_key_{s}").alias("group_key"))
                               for s in "ab"]).alias(name) for name, pick in (("p", F.least), ("q", F.greatest))])
              .groupBy("p", "q").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= SHARED))
    cell = F.struct("component", "group_key")
    members = (pairs.join(placed.select(cell.alias("p"), F.col("set_key").alias("x")), "p")
                    .join(placed.select(cell.alias("q"), F.col("set_key").alias("y")), "q").select("x", "y"))
    more = _verified(run, docs, classes, members, "second")
    ends = placed.select("set_key", "component")
    bridges = (more.join(ends.select(F.col("set_key").alias("x"), F.col("component").alias("src")), "x")
                   .join(ends.select(F.col("set_key").alias("y"), F.col("component").alias("dst")), "y"))
    merged = connected_components(bridges).withColumnRenamed("component", "whole")
    whole = (placed.join(merged.withColumnRenamed("node", "component"), "component", "left")
                   .withColumn("whole", F.coalesce("whole", "component")))
    names = whole.groupBy("whole").agg(F.min("first").alias("top"))
    named = run.write(whole.join(names, "whole").select("set_key", F.col("top.doc_id").alias("component_id"),
                                                        F.col("top.row_key").alias("top_key")), "named")
    return (filled.join(named, "set_key")
                  .select("doc_id", "row_key", "n_shingles", "component_id", (F.col("row_key") == F.col("top_key")).alias("is_first"))
                  .unionByName(signatures.where("n_shingles = 0").select(
                      "doc_id", "row_key", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("is_first"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
    return groups.select("doc_id", "n_shingles", "component_id")
