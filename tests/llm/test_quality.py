"""Quality rules and scores by held-out labels, licences by hand-made trees,
and the pipeline's stages."""

from __future__ import annotations

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from prospecta.llm import licenses, pairwise_quality, quality_rules


def test_scores_agree_with_held_out_labels(spark, sf01):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf01}/labels.parquet").collect()}
    rows = [r for r in pairwise_quality.document_quality_scores(spark, sf01).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert all(0 <= r.score <= 1 for r in rows)
    for label in (0, 1):
        own = [r.predicted == label for r in rows if labels[r.doc_id] == label]
        assert np.mean(own) > 0.95


def test_scores_without_labels_of_both_kinds():
    model = pairwise_quality.fit_preferences(np.ones((3, 4)), np.ones(3, bool))
    assert (model.score(np.ones((2, 4))) >= pairwise_quality.GOOD_SCORE).all()


def test_statistics_of_small_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b\n\na b\n \n"), (4, "x y z u v x y z u v w #*é")], "doc_id int, text string")
    got = {r.doc_id: r["_stats"] for r in quality_rules.with_statistics(docs).collect()}
    assert got[1].n_words == got[2].n_words == 0 and got[1].n_dup_lines == 0
    assert (got[3].n_words, got[3].n_dup_lines, got[3].n_repeat_words) == (4, 1, 0)
    assert (got[4].n_words, got[4].word_chars, got[4].n_symbols, got[4].n_repeat_words) == (12, 14, 2, 10)


def test_rules_separate_what_thresholds_can():
    rnd = np.random.default_rng(1)
    x = rnd.random((3000, len(quality_rules.FEATURES)))
    bad = (x[:, 0] > 0.8) | ((x[:, 1] > 0.7) & (x[:, 2] < 0.3))
    rules = quality_rules.learn_rules(x[:2000], bad[:2000])
    found = np.any([quality_rules._covered(rule, x[2000:]) for rule in rules], axis=0)
    assert np.mean(found == bad[2000:]) > 0.97
    assert quality_rules.learn_rules(x, np.zeros(3000, bool)) == []


def test_a_file_takes_the_nearest_licence_above_it(spark):
    mit, apache = licenses.NOTICES["MIT"], licenses.NOTICES["Apache-2.0"]
    files = [("r/LICENSE", mit), ("r/a/NOTICE.txt", f"Some words first.\n{apache}"), ("r/a/b/x.py", "plain words only here"),
             ("r/c.py", None), ("r/a/own.py", f"code\n{mit}\ncode"), ("other/x.py", ""), (None, mit)]
    got = {r.path: (r.license, r.license_path) for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"r/LICENSE": ("MIT", "r/LICENSE"), "r/a/NOTICE.txt": ("Apache-2.0", "r/a/NOTICE.txt"),
                   "r/a/b/x.py": ("Apache-2.0", "r/a/NOTICE.txt"), "r/c.py": ("MIT", "r/LICENSE"),
                   "r/a/own.py": ("MIT", "r/a/own.py"), "other/x.py": (None, None), None: (None, None)}


def test_full_texts_and_headers_are_recognised(spark):
    texts = licenses.license_texts()
    comment = lambda text, mark: "".join(f"{mark} {line}\n" for line in text.split("\n"))
    files = [("b/LICENSE", f"Copyright (c) 2020, Some Holder\n\n{texts['BSD-3-Clause']}"), ("b/src/x.c", "int x;"),
             ("m.py", f"import os\n{comment(texts['MIT'], '#')}\nprint(os.name)\n" + "other = 'words of code'\n" * 9),
             ("a.c", f"/* {texts['Apache-2.0+header']} */\nint some, more, names, of, variables;"), ("g/COPYING", texts["GPL-3.0"])]
    got = {r.path: r.license for r in licenses.scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"b/LICENSE": "BSD-3-Clause", "b/src/x.c": "BSD-3-Clause", "m.py": "MIT", "a.c": "Apache-2.0", "g/COPYING": "GPL-3.0"}


def test_each_text_is_compared_once(spark):
    files = spark.createDataFrame([(f"{i}.py", licenses.NOTICES["MIT"]) for i in range(20)], "path string, text string")
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def parts(text):
        seen.add(1)
        return [text]

    assert licenses.own_licenses(files, licenses.NOTICES, {"": 20}, parts).count() == 20
    assert seen.value == 20


def test_repeated_rows_and_taken_names(spark):
    near = "Released under the MIT License by people who like long extra words here."
    rows = [("a/x.py", near), ("a/y.py", "plain words"), ("b/LICENSE", licenses.NOTICES["MIT"])]
    scan = lambda files: licenses.scan_licenses(spark.createDataFrame([(*f, "old", 1) for f in files], "path string, text string, license string, similarity int"))
    once, often = scan(rows), scan(rows + [rows[0], rows[2], ("a/x.py", "other words")] * 3)
    assert once.columns == ["path", "text", "license", "similarity", "license_path"] and often.count() == 12
    assert {(r.path, r.license) for r in often.collect()} == {(r.path, r.license) for r in once.collect()} == {
        ("a/x.py", None), ("a/y.py", None), ("b/LICENSE", "MIT")}
    assert max(r.similarity or 0 for r in often.collect()) <= 1 + 1e-9
    assert scan([rows[0]]).limit(0).count() == 0


def test_stages_take_odd_rows_and_empty_tables(spark, sf01):
    """All texts are made up. Names that stages use inside are taken by other columns."""
    long = " ".join(f"w{i}" for i in range(60_000))
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good), (1, good), (2, good), (3, None), (None, long), (4, ""), (5, long + " more"), (6, " \n\n"), (None, None)]
    docs = spark.createDataFrame([(i, t, "a", "b", 5, None) for i, t in rows],
                                 "doc_id long, text string, row_key string, license string, n_chars long, component_id int")
    for name, stage in corpus_pipeline.STAGES:
        left, none = stage(spark, docs, sf01), stage(spark, docs.limit(0), sf01)
        assert none.count() == 0, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert left.columns == docs.columns and {r.doc_id for r in left.collect()} <= {r[0] for r in rows}, name
        else:
            assert left.count() == len(rows)
    one = corpus_pipeline.keep_one_of_each_group(spark, docs, sf01).where("text is not null and text like 'word0 %'")
    assert [r.doc_id for r in one.collect()] == [1]


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf01)
        left = spark.createDataFrame(left.toArrow(), left.schema)
        assert left.columns == docs.columns and 0 < left.count() < rows
        docs, rows = left, left.count()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf01).count() == rows
