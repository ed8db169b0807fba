"""Audit of how text filters interact: what each removes, alone and in any order.

Whether a document survives depends on the set of filters in use. With five
filters there are 32 sets, so a document's fate under all of them is one 32-bit
word: bit S is set if it passes every filter of set S. How many documents
survive each set is then a count of set bits per position. Words are added up
three at a time by carry-save adders, which count all 32 positions at once.

Every figure about an order of filters follows from these counts: what a filter
removes at its place is what survives the filters before it, less what also
survives this one. So the corpus is read once, whatever the number of orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from prospecta.llm.text_arrays import SPACE, mix, span_hashes, text_slices, word_spans
from prospecta.session import run_dir

# Filters of the text audit by letter, and the limits at which a text fails.
SHORT, REPETITIVE, CAPITALS, SYMBOLS, COPY = FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOL_BYTES = np.isin(np.arange(256), list(b"#$%&*|"))
CAPITAL_BYTES = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def position_counts(words: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """How many of the 32-bit ``words`` of each group have each bit set."""
    counts, weight = np.zeros((groups, 32), np.int64), 1
    while len(words):
        carried = []
        while True:
            order = np.argsort(group, kind="stable")
            words, group = words[order], group[order]
            size = np.bincount(group, minlength=groups)
            if size.max() == 1:
                break
            # Deal each group's words into rows of three; one full adder per row
            # leaves a word of the same weight and one of twice the weight.
            triples = -(-size // 3)
            first = np.cumsum(size) - size
            lanes = np.zeros(3 * triples.sum(), np.uint32)
            lanes[3 * (np.cumsum(triples) - triples)[group] + np.arange(len(words)) - first[group]] = words
            a, b, c = lanes.reshape(-1, 3).T
            group = np.repeat(np.arange(groups), triples)
            carry = a & b | c & (a ^ b)
            carried.append((carry[carry > 0], group[carry > 0]))
            words = a ^ b ^ c
        counts[group] += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).astype(np.int64)
        words = np.concatenate([w for w, _ in carried] or [words[:0]])
        group = np.concatenate([g for _, g in carried] or [group[:0]])
        weight *= 2
    return counts


def survival_words(failed: np.ndarray, filters: int) -> np.ndarray:
    """Truth table of each document as a word: bit S is set if none of the
    filters of set S is among those it ``failed`` (both as bit sets)."""
    words = np.zeros(len(failed), np.uint32)
    for chosen in range(1 << filters):
        words |= ((failed & chosen) == 0).astype(np.uint32) << np.uint32(chosen)
    return words


def survivors(docs: DataFrame, filters: int, classes: list[str]) -> DataFrame:
    """Survivors of every set of ``filters`` (five at most) per ``part``.

    ``docs`` has ``part``, ``failed`` (int, bit i for filter i) and boolean columns
    ``classes``. The result has ``part`` and, as arrays by set, ``all`` and the
    survivors of each class. Words are counted where they are made, so a part
    that holds most documents sends a few counts per batch to the shuffle.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            kind = sum(batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) << i for i, c in enumerate(classes))
            key, group = np.unique((parts.indices.to_numpy() << len(classes)) + kind, return_inverse=True)
            words = survival_words(batch.column("failed").to_numpy(), filters)
            counts = position_counts(words, group, len(key))
            yield pa.RecordBatch.from_arrays(
                [parts.dictionary.take(pa.array(key >> len(classes))), *[pa.array((key >> i & 1).astype(bool)) for i in range(len(classes))],
                 pa.array(list(counts), pa.list_(pa.int64()))], ["part", *classes, "counts"])

    schema = ", ".join(["part string", *[f"{c} boolean" for c in classes], "counts array<long>"])
    counts = docs.select("part", "failed", *classes).mapInArrow(counted, schema)
    chosen = {"all": F.lit(True), **{c: F.col(c) for c in classes}}
    sums = {name: [F.sum(F.when(test, F.col("counts")[s]).otherwise(0)).alias(f"{name}_{s}") for s in range(1 << filters)]
            for name, test in chosen.items()}
    return (counts.groupBy("part").agg(*[c for columns in sums.values() for c in columns])
                  .select("part", *[F.array(*[f"{name}_{s}" for s in range(1 << filters)]).alias(name) for name in sums]))


def _set_of(letters: Column, filters: str) -> Column:
    return sum((F.contains(letters, F.lit(f)).cast("int") * (1 << i) for i, f in enumerate(filters)), F.lit(0))


def _average_removals(counts: Column, filters: str) -> Column:
    """Per filter, what it removes summed over all orders of the filters."""
    n, out = len(filters), []
    for i in range(n):
        before = [s for s in range(1 << n) if not s >> i & 1]
        out.append(sum((factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * (counts[s] - counts[s | 1 << i]) for s in before), F.lit(0)))
    return F.array(*out)


def removal_orders(counts: DataFrame, filters: str, classes: dict[str, str]) -> DataFrame:
    """One row per part, order of the ``filters`` (a letter each) and step.

    ``counts`` comes from :func:`survivors`. ``kept`` and ``removed`` are the
    documents left after the step and removed by it, ``redundant`` those that fail
    its filter but went earlier, ``unique_fails`` those that fail no other filter,
    ``shapley`` the filter's removals summed over all orders. ``classes`` names a
    column of removed documents for each class.
    """
    everything = F.lit((1 << len(filters)) - 1)
    steps = (counts.withColumn("average", _average_removals(F.col("all"), filters))
                   .withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(filters)])))
                   .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
                   .withColumn("own", _set_of(F.expr("substring(filter_order, step, 1)"), filters))
                   .withColumn("before", _set_of(F.expr("substring(filter_order, 1, step - 1)"), filters))
                   .withColumn("after", F.col("before") + F.col("own")))
    at = lambda name, chosen: F.get(F.col(name), chosen)
    removed = lambda name: at(name, F.col("before")) - at(name, F.col("after"))
    return steps.select(
        "part", "filter_order", "step", at("all", F.col("after")).alias("kept"), removed("all").alias("removed"),
        (at("all", F.lit(0)) - at("all", F.col("own")) - removed("all")).alias("redundant"),
        (at("all", everything - F.col("own")) - at("all", everything)).alias("unique_fails"),
        *[removed(c).alias(name) for c, name in classes.items()],
        F.get("average", F.log2("own").cast("int")).alias("shapley"))


@F.arrow_udf(IntegerType())
def failed_text_filters(texts: pa.Array) -> pa.Array:
    """Set of the first four filters that each text fails, as bits; NULL is an empty text."""
    out = np.zeros(len(texts), np.int32)
    for row, data, offsets in text_slices(texts):
        within = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        starts, ends, first = word_spans(data, offsets, ~SPACE)
        words = np.diff(first)
        # Words of different texts must not meet, so the text's number goes into the hash.
        text = np.repeat(np.arange(len(words), dtype=np.uint64), words)
        hashes = span_hashes(data, starts, ends) ^ mix(text + np.uint64(1))
        _, place = np.unique(hashes, return_index=True)
        distinct = np.bincount(text[place].astype(np.int64), minlength=len(words))
        fails = (words < LEAST_WORDS, 100 * distinct < LEAST_DISTINCT_PERCENT * words,
                 100 * within(CAPITAL_BYTES[data]) > MOST_CAPITALS_PERCENT * within((data & 0xC0) != 0x80), within(SYMBOL_BYTES[data]) > 0)
        out[row:row + len(words)] = sum(test.astype(np.int32) << i for i, test in enumerate(fails))
    return pa.array(out)


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Interaction of the five text filters per ``source`` of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``; other columns are ignored. The fifth filter
    removes a text that a lower ``doc_id`` holds anywhere in the table; an id
    of NULL is above all others, and rows with equal id and text don't remove
    each other. NULL texts are empty texts, and a NULL source is the part ''.
    A document with several labels has a class if one of them says so. No
    documents give no rows.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "filter_audit")
    text = F.coalesce("text", F.lit(""))
    docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.md5(text)).alias("content"),
                failed_text_filters("text").alias("failed")).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    (texts.groupBy("content").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
          .where("n > 1").drop("n").write.parquet(f"{path}/copied"))
    # As a written table, so that Spark can split the rows of a text with very many copies.
    copied = spark.read.parquet(f"{path}/copied")
    of_class = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_copy = F.col("first").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first")))
    marked = (texts.join(of_class, "doc_id", "left").join(copied, "content", "left")
                   .select("part", (F.col("failed") + F.when(is_copy, 1 << FILTERS.index(COPY)).otherwise(0)).alias("failed"),
                           *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")]))
    return removal_orders(survivors(marked, len(FILTERS), ["good", "toxic"]), FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return audit_text_filters(docs, labels)
