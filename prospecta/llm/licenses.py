"""Licence detection in a tree of source files.

Notices are recognised by the cosine of TF-IDF vectors: each line of a file,
and the file as a whole, is compared with short templates of common licence
notices. The file and its comment blocks are also compared with the full texts
of common licences and their standard headers. Term weights come from how many files use a term. Only terms that
occur in a template are weighed one by one; any other word counts as a rare
term that no template has, which lowers the similarity of ordinary prose.

A file without a notice of its own takes the licence of the nearest directory
above it that holds a licence file (``LICENSE``, ``COPYING``, ``NOTICE``).

Everything runs as Spark expressions and joins. Lines that can't reach the
limit, because too few of their words occur in any template, are dropped
before terms are spread over rows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.llm.expressions import ascii_lower, broadcast_if_small, let
from prospecta.session import run_dir

LEAST_SIMILARITY = 0.7
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
WORD_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Usual one-sentence notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "ISC": "Released under the ISC License.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


# What opens or ends a comment, and the start of a line that isn't a comment of its own.
COMMENT_ENDS = r"/\*|\*/|<!--|-->|\"\"\"|'''"
CODE_LINE = r"\n(?![ \t]*(?:#|//|--|;|%))"


@cache
def license_texts() -> dict[str, str]:
    """Full texts and standard headers, by SPDX identifier; what follows a plus
    sign tells texts of one licence apart."""
    return {path.stem: path.read_text("utf-8") for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}


def lines_and_text(text: Column) -> Column:
    return F.array_distinct(F.concat(F.split(text, "\n"), F.array(text)))


def blocks_and_text(text: Column) -> Column:
    """The text and its comment blocks."""
    return F.array_distinct(F.concat(F.array(text), F.split(text, COMMENT_ENDS), F.split(text, CODE_LINE)))


def _terms(text: Column) -> Column:
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")
    return F.array_distinct(F.transform(words, lambda w: ascii_lower(w)))


def _template_rows(templates: dict[str, str]) -> list[tuple[str, str]]:
    return [(name, term) for name, text in templates.items()
            for term in sorted({w.lower() for w in re.split(WORD_BREAKS, text) if w})]


def _known(terms: list[str]) -> Callable[[Column], Column]:
    """Function that keeps the entries of an array that are among ``terms``. The
    list of literals becomes one hash set, built once."""
    return lambda words: F.filter(words, lambda word: word.isin(terms))


def term_counts(files: DataFrame, terms: list[str]) -> dict[str, int]:
    """In how many rows each of ``terms`` occurs; under '', the number of rows."""
    found = F.concat(_known(terms)(_terms(F.col("text"))), F.array(F.lit("")))
    used = files.select(F.explode(found).alias("term")).groupBy("term").agg(F.count("*").alias("files"))
    return {r["term"]: r["files"] for r in used.collect()}  # no more rows than terms


def own_licenses(files: DataFrame, templates: dict[str, str], counts: dict[str, int],
                 parts: Callable[[Column], Column] = lines_and_text) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the best notice in each file
    that has one. ``counts`` come from :func:`term_counts`, and ``parts`` gives
    what of a text is compared with the templates."""
    spark, path = files.sparkSession, run_dir(files.sparkSession, "licenses")
    rows = _template_rows(templates)
    known = _known(sorted({term for _, term in rows}))
    # Parts are told apart by the whole row, as several rows may share a path.
    texts = files.select("path", "text", F.xxhash64("path", "text").alias("row"))
    n_files = counts.get("", 0)
    weigh = lambda used_in: math.log((n_files + 1) / (used_in + 1)) + 1
    weights = spark.createDataFrame([(name, term, weigh(counts.get(term, 0))) for name, term in rows],
                                    "license string, term string, weight double")
    norms = weights.groupBy("license").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    templates_by_term = F.broadcast(weights.join(norms, "license"))
    rare = weigh(0)
    squares: dict[str, float] = {}
    for name, term in rows:
        squares[name] = squares.get(name, 0) + weigh(counts.get(term, 0)) ** 2
    # With fewer terms of a template, no part reaches the limit for any. Each term takes a character and a break.
    least = math.ceil(LEAST_SIMILARITY ** 2 * min(squares.values()) / rare ** 2 - 1e-9)
    lines = F.filter(parts(F.col("text")), lambda part: F.length(part) >= 2 * least - 1)
    # Chosen inside the array: as a filter on rows, Spark would split every part into terms again for each test.
    scored = F.transform(lines, lambda part: let(_terms(part), lambda terms: F.struct(known(terms).alias("known"), F.size(terms).alias("n"))))
    likely = F.filter(scored, lambda t: (F.size(t["known"]) >= LEAST_SIMILARITY ** 2 * F.greatest(t["n"], F.lit(1))) & (F.size(t["known"]) >= least))
    units = (texts.where(F.col("text").isNotNull()).select("path", "row", F.posexplode(likely).alias("unit", "t"))
                  .select("path", "row", "unit", (F.col("t.n") - F.size("t.known")).alias("unknown"), F.explode("t.known").alias("term"))
                  .dropDuplicates(["row", "unit", "term"]))
    # Written, since the lengths and the products both read it and would each split every text into terms.
    units.write.parquet(f"{path}/units")
    units = spark.read.parquet(f"{path}/units")
    own = F.broadcast(weights.select("term", F.col("weight").alias("own")).distinct())
    lengths = (units.join(own, "term").groupBy("row", "unit")
                    .agg(F.sqrt(F.sum(F.col("own") ** 2) + F.first("unknown") * rare ** 2).alias("length")))
    products = (units.join(templates_by_term, "term").groupBy("path", "row", "unit", "license")
                     .agg((F.sum(F.col("weight") ** 2) / F.first("norm")).alias("product")))
    # Rounded, as the last digits of a sum depend on its order and would decide ties.
    best = (products.join(lengths, ["row", "unit"]).withColumn("similarity", F.round(F.col("product") / F.col("length"), 6))
                    .where(F.col("similarity") >= LEAST_SIMILARITY)
                    .groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("best")))
    best.select("path", F.substring_index("best.license", "+", 1).alias("license"), "best.similarity").write.parquet(f"{path}/best")
    return spark.read.parquet(f"{path}/best")


def scan_licenses(files: DataFrame, templates: dict[str, str] = NOTICES) -> DataFrame:
    """``files`` (``path``, ``text`` and any other columns) with ``license``,
    ``similarity`` and ``license_path``: the file that the licence comes from,
    the file itself or a licence file above it.

    Files without any have NULL there, as have files with a NULL path. Of
    several licence files in one directory the best match counts, and of equal
    ones the last in the alphabet. Rows that share a path are one file, whose
    best match counts; each of them is returned. Columns of ``files`` named
    like one of the results are replaced. An empty table gives no rows.
    """
    files = files.drop("license", "similarity", "license_path")
    full = license_texts()
    counts = term_counts(files, sorted({term for _, term in _template_rows(templates) + _template_rows(full)}))
    own = (own_licenses(files, templates, counts).unionByName(own_licenses(files, full, counts, blocks_and_text))
           .groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("best")).select("path", "best.license", "best.similarity"))
    folder = F.regexp_replace("path", "[^/]*$", "")
    by_folder = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("folder"))
                    .agg(F.max(F.struct("similarity", "license", "path")).alias("found")))
    # "a/b/c.txt" lies in "a/b/", "a/" and "".
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1),
                        lambda n: F.concat_ws("/", F.slice(parts, 1, n), F.when(n > 0, F.lit(""))))
    missing = files.where("path is not null").select("path").distinct().join(own, "path", "left_anti")
    inherited = (missing.select("path", F.explode(above).alias("folder")).join(broadcast_if_small(by_folder, 200), "folder")
                        .groupBy("path").agg(F.max(F.struct(F.length("folder").alias("depth"), "found")).alias("nearest"))
                        .select("path", F.col("nearest.found.license").alias("license"),
                                F.col("nearest.found.similarity").alias("similarity"), F.col("nearest.found.path").alias("license_path")))
    found = own.withColumn("license_path", F.col("path")).unionByName(inherited)
    return files.join(found, "path", "left")
