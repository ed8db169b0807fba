"""Quality rules learned as a decision list over text statistics.

Each document gets a few counts (words, symbols, capitals, repeated words and
lines), all by Spark expressions. Labelled documents then teach an ordered
list of rules by sequential covering: a rule grows condition by condition
(``statistic >= threshold`` or ``<=``) on two thirds of the sample until it
covers no good document, is pruned from its end on the last third, and the
bad documents that it covers are set aside before the next rule grows. The
list becomes one conditional expression that names the rule a document
breaks, so people can read, change and explain it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm.expressions import gram_hashes, let

SPACES = r"[\x20\x09-\x0D]+"
REPEAT_WORDS = 5
# Fixed limits that no learned rule can lift.
LEAST_WORDS, MOST_REPEATED_PERCENT = 10, 20
# Labelled documents that the rules are learned from, at most.
SAMPLE_ROWS = 20_000
MOST_RULES, MOST_CONDITIONS = 8, 3
# A rule is kept if at least this share of what it rejects is bad, on rows it didn't grow on.
LEAST_PRECISION = 0.9

FEATURES = ("symbols_per_word", "capital_share", "echo_share", "repeat_share", "dup_line_share", "word_length")


def _words_in_repeats(words: Column) -> Column:
    """Words that lie in a five-word window which occurs at least twice."""
    def covered(grams: Column) -> Column:
        ranked = F.sort_array(F.transform(grams, lambda gram, i: F.struct(gram.alias("gram"), i.alias("at"))))
        return let(ranked, lambda all_: let(
            F.sort_array(F.transform(
                F.filter(all_, lambda s, i: F.coalesce(F.get(all_, i - 1)["gram"] == s["gram"], F.lit(False))
                         | F.coalesce(F.get(all_, i + 1)["gram"] == s["gram"], F.lit(False))), lambda s: s["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda p, i: F.least(F.lit(REPEAT_WORDS), F.get(at, i + 1) - p)), F.lit(0), lambda a, b: a + b)))
    return let(gram_hashes(words, REPEAT_WORDS),
               lambda grams: F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered(grams)))


def text_statistics(text: Column) -> Column:
    """Struct of counts over one text; NULL counts as empty. Words are runs of
    non-blank characters, and lines without a word don't count as repeated."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(F.array_remove(F.split(text, SPACES), ""), lambda words: let(
        F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(hashes, lambda h, i: F.get(hashes, i - 1) == h)).cast("long").alias("n_echoes"),
            _words_in_repeats(hashes).cast("long").alias("n_repeat_words"))))
    n_lines = let(lines, lambda all_: F.struct(
        F.size(all_).cast("long").alias("n_lines"),
        (F.size(all_) - F.size(F.array_distinct(all_))).cast("long").alias("n_dup_lines")))
    return F.struct(of_words.alias("words"), n_lines.alias("lines"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_stats``; no other column changes."""
    return (docs.withColumn("_raw", text_statistics(F.col("text")))
                .withColumn("_stats", F.struct("_raw.words.*", "_raw.lines.*", "_raw.n_symbols", "_raw.n_capitals"))
                .drop("_raw"))


def _features(stats: str = "_stats") -> dict[str, Column]:
    s = {name: F.col(f"{stats}.{name}") for name in
         ("n_words", "word_chars", "n_echoes", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_capitals")}
    words, chars, lines = (F.greatest(s[n], F.lit(1)) for n in ("n_words", "word_chars", "n_lines"))
    return dict(zip(FEATURES, (s["n_symbols"] / words, s["n_capitals"] / chars, s["n_echoes"] / words,
                               s["n_repeat_words"] / words, s["n_dup_lines"] / lines, s["word_chars"] / words)))


def base_failed(stats: str = "_stats") -> Column:
    """Whether a document breaks one of the fixed limits."""
    n = F.col(f"{stats}.n_words")
    return (n < LEAST_WORDS) | (100 * F.col(f"{stats}.n_repeat_words") > MOST_REPEATED_PERCENT * n)


@dataclass(frozen=True)
class Condition:
    feature: int
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        column = x[:, self.feature]
        return column >= self.threshold if self.above else column <= self.threshold


def _covered(rule: list[Condition], x: np.ndarray) -> np.ndarray:
    inside = np.ones(len(x), bool)
    for condition in rule:
        inside &= condition.holds(x)
    return inside


def _best_condition(x: np.ndarray, bad: np.ndarray) -> tuple[float, Condition] | None:
    """The condition that gains most information about bad rows per bad row kept."""
    before = np.log2(bad.mean())
    best = None
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        values, marks = x[order, feature], bad[order]
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        if not len(cuts):
            continue
        below = np.concatenate([[0], np.cumsum(marks)])[cuts]
        for above, hits, rows in ((True, marks.sum() - below, len(x) - cuts), (False, below, cuts)):
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / rows) - before)
            i = int(np.argmax(gain))
            if best is None or gain[i] > best[0]:
                best = float(gain[i]), Condition(feature, above, float(values[cuts[i] - 1] + values[cuts[i]]) / 2)
    return best


def _precision(rule: list[Condition], x: np.ndarray, bad: np.ndarray) -> tuple[float, int]:
    inside = _covered(rule, x)
    return (float(bad[inside].mean()) if inside.any() else 0.0), int(inside.sum())


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[list[Condition]]:
    """Ordered rules that cover the ``bad`` rows of a feature table."""
    left, last = np.ones(len(x), bool), np.arange(len(x)) % 3 == 2
    rules: list[list[Condition]] = []
    while len(rules) < MOST_RULES and (left & ~last & bad).any():
        inside, rule = left & ~last, []
        while len(rule) < MOST_CONDITIONS and not bad[inside].all():
            found = _best_condition(x[inside], bad[inside])
            if found is None or found[0] <= 0:
                break
            rule.append(found[1])
            inside &= found[1].holds(x)
        if not rule:
            break
        check = left & last
        while len(rule) > 1 and _precision(rule[:-1], x[check], bad[check])[0] >= _precision(rule, x[check], bad[check])[0]:
            rule = rule[:-1]
        precision, rows = _precision(rule, x[check], bad[check])
        if precision < LEAST_PRECISION or not rows:
            break
        rules.append(rule)
        left &= ~_covered(rule, x)
    return rules


def broken_rule(rules: list[list[Condition]], stats: str = "_stats") -> Column:
    """Text of the first rule that a document breaks, or NULL."""
    features = list(_features(stats).items())
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        parts = [(features[c.feature], ">=" if c.above else "<=", c.threshold) for c in rule]
        test = F.lit(True)
        for (_, column), sign, limit in parts:
            test &= column >= limit if sign == ">=" else column <= limit
        verdict = F.when(test, " and ".join(f"{name} {sign} {limit:.4g}" for (name, _), sign, limit in parts)).otherwise(verdict)
    return verdict


def fit_rules(docs: DataFrame, labels: DataFrame) -> list[list[Condition]]:
    """Learn rules from at most ``SAMPLE_ROWS`` rows of ``labels`` (``doc_id``,
    ``quality``: 1 good, 0 bad), chosen by a hash of the id. Rows without a
    label or a document are ignored; without both kinds there are no rules."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id")
                    .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # The limits are tested on the driver: as a filter, Spark would compute them for all documents.
    rows = (with_statistics(sample)
            .select("doc_id", base_failed(), "quality", *[c.cast("double").alias(n) for n, c in _features().items()]).collect())
    rows.sort(key=lambda r: (zlib.crc32(str(r[0]).encode()), *r))
    table = np.array([r[2:] for r in rows if not r[1]], float).reshape(-1, 1 + len(FEATURES))
    return learn_rules(table[:, 1:], table[:, 0] == 0)


def apply_rules(docs: DataFrame, rules: list[list[Condition]]) -> DataFrame:
    """``docs`` with ``_stats``, ``_base_failed`` and ``_broken`` (the learned
    rule that a document breaks, or NULL)."""
    return (with_statistics(docs).withColumn("_base_failed", base_failed())
                                 .withColumn("_broken", broken_rule(rules)))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document under rules learned from the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rules = fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_rules(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[f"_stats.{n}" for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("_base_failed").alias("base_failed"),
        (~F.col("_base_failed") & F.col("_broken").isNull()).alias("kept"),
        F.col("_broken").alias("broken_rule"))
