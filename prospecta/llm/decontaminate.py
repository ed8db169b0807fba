"""Benchmark decontamination by winnowed fingerprints.

Every text is hashed in runs of five words. Of each six consecutive hashes
only the smallest is kept, so any span of ten words that two texts share has
a kept hash in common, while about two in seven hashes are kept. Documents
meet benchmark items on these hashes; a match is then extended word by word
to both sides and counts if at least ten words agree. An item of fewer than
ten words counts where it occurs as a whole; its fingerprint is one hash of
all its words, and documents are hashed in that length too.

Everything runs as Spark expressions. The fingerprints of the benchmark are
broadcast if they are small, and joined by shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.expressions import ascii_lower, broadcast_if_small, gram_hashes, let, positions
from prospecta.session import run_dir

SPAN_WORDS = 10
GRAM_WORDS = 5
WINDOW = SPAN_WORDS - GRAM_WORDS + 1
# Words are runs of digits, letters and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_hashes(text: Column) -> Column:
    """Hash of every word, with A-Z in lower case. NULL has no words."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(ascii_lower(w)))


def kept_hashes(words: Column) -> Column:
    """The smallest gram hash of every window, each once."""
    return let(gram_hashes(words, GRAM_WORDS), lambda grams: F.array_distinct(F.transform(
        positions(F.size(grams) - (WINDOW - 1)),
        lambda i: F.least(*[F.get(grams, i + j) for j in range(WINDOW)]))))


def _seeds(words: Column, size: int, wanted: Column | None = None) -> Column:
    """Grams of ``size`` words, all or those in ``wanted``: hash, position, size
    and the words next to it on either side that an extension may need."""
    reach = SPAN_WORDS - GRAM_WORDS
    seeds = let(gram_hashes(words, size), lambda grams: F.transform(
        grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
    if wanted is not None:
        seeds = F.filter(seeds, lambda s: F.array_contains(wanted, s["gram"]))
    return F.transform(seeds, lambda s: F.struct(
        s["gram"].alias("gram"), s["at"].alias("at"), F.lit(size).alias("size"),
        F.array(*[F.get(words, s["at"] - 1 - j) for j in range(reach)]).alias("left"),
        F.array(*[F.get(words, s["at"] + size + j) for j in range(reach)]).alias("right")))


def _agreeing(a: str, b: str) -> Column:
    """How many entries two arrays share before the first that differs or is missing."""
    count = None
    for i in range(SPAN_WORDS - GRAM_WORDS):
        differs = ~F.coalesce(F.col(a)[i] == F.col(b)[i], F.lit(False))
        count = F.when(differs, i) if count is None else count.when(differs, i)
    return count.otherwise(SPAN_WORDS - GRAM_WORDS)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with ``row_key`` (the hash of
    both), ``n_words``, ``n_hit``
    (words inside a shared span) and ``items`` (sorted ids, as strings, of the
    benchmark items that share one).

    NULL and empty texts have no words; items without words or id match
    nothing. Items that share an id count as one.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "decontaminate")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    items = (benchmark.select(F.col("item_id").cast("string").alias("item"), word_hashes(F.col("text")).alias("words"))
                      .where((F.size("words") > 0) & F.col("item").isNotNull()))
    length = F.least(F.size("words"), F.lit(SPAN_WORDS))
    # At most nine lengths, so at most nine more kinds of grams.
    short = sorted(r[0] for r in items.select(length).distinct().collect() if r[0] < SPAN_WORDS)
    size = F.when(length < SPAN_WORDS, length).otherwise(GRAM_WORDS)

    def marks(words: Column) -> Column:
        return F.array_distinct(F.concat(kept_hashes(words), *[gram_hashes(words, n) for n in short]))

    def seeds(words: Column, wanted: Column | None = None) -> Column:
        return F.concat(*[_seeds(words, n, wanted) for n in sorted({GRAM_WORDS, *short})])

    prints = written(
        items.select("item", length.alias("least_words"), size.alias("item_size"),
                     F.explode(let(F.col("words"), lambda w: seeds(w, marks(w)))).alias("s"))
             .where(F.col("s.size") == F.col("item_size"))
             .select("item", "least_words", "s.gram", F.col("s.left").alias("item_left"), F.col("s.right").alias("item_right"))
             .distinct(), "benchmark")

    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    marked = written(keyed.select("doc_id", "row_key", word_hashes(F.col("text")).alias("words"))
                          .select("doc_id", "row_key", F.size("words").alias("n_words"),
                                  let(F.col("words"), marks).alias("marks")), "documents")
    # Most documents share no hash with the benchmark; only the others are read again.
    shared = written(marked.select("row_key", F.explode("marks").alias("gram"))
                           .join(broadcast_if_small(prints.select("gram").distinct(), 16), "gram")
                           .groupBy("row_key").agg(F.collect_set("gram").alias("grams")), "shared")
    around = (keyed.join(broadcast_if_small(shared, 200), "row_key")
                   .select("row_key", "grams", word_hashes(F.col("text")).alias("words"))
                   .select("row_key", F.explode(let(F.col("words"), lambda w: seeds(w, F.col("grams")))).alias("s"))
                   .select("row_key", "s.*"))
    left, right = _agreeing("left", "item_left"), _agreeing("right", "item_right")
    spans = (around.join(broadcast_if_small(prints, 200), "gram")
                   .select("row_key", "item", "least_words", (F.col("at") - left).alias("start"),
                           (F.col("at") + F.col("size") + right).alias("end"))
                   .where(F.col("end") - F.col("start") >= F.col("least_words")))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
            F.greatest(done["end"], span["end"]).alias("end")))["n"]
    found = (spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"),
                                          F.array_sort(F.collect_set("item")).alias("items"))
                  .select("row_key", covered.alias("n_hit"), "items"))
    return (marked.select("doc_id", "row_key", F.col("n_words").cast("long").alias("n_words")).join(found, "row_key", "left")
                  .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also occurs in a benchmark, and in which items."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))
