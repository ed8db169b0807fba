"""Filter interactions against a document-by-document replay of every order.
All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np

from prospecta.llm.filter_audit import audit_text_filters, position_counts

COLUMNS = "doc_id long, text string, source string, part int, failed string"


def fails(text, doc_id, first):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] is not None and (doc_id is None or doc_id > first[text])}


def replay(rows, labels):
    first = {}
    for doc_id, text, _ in rows:
        known = [i for i in (first.get(text or ""), doc_id) if i is not None]
        first[text or ""] = min(known, default=None)
    docs = [(source or "", fails(text or "", i, first), labels.get(i, (0, 0))) for i, text, source in rows]
    out, total = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {d[0] for d in docs}:
            left = [d for d in docs if d[0] == part]
            for step, name in enumerate(order, 1):
                gone, failing = [d for d in left if d[1][name]], [d for d in docs if d[0] == part and d[1][name]]
                left = [d for d in left if not d[1][name]]
                total[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(sum(d[1].values()) == 1 for d in failing),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
    return {(part, order, step): (*v, total[part, order[step - 1]]) for (part, order, step), v in out.items()}


def test_audit_equals_a_replay_of_all_orders(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(90)] + ["É", "#x", "UP", "Café"]
    texts = [" ".join(rnd.choices(words[:rnd.choice([20, 90, 94])], k=rnd.choice([0, 3, 49, 50, 51, 80, 120]))) for _ in range(60)]
    rows = [(i, rnd.choice(texts), rnd.choice(["a", "b", None])) for i in range(150)]
    rows += [(None, texts[0], "a"), (None, "alone", "a"), (None, "alone", "a"), (7000, None, "b"), (7001, "", "b"), rows[0], (8000, "long word " * 50_000, "c")]
    labels = {i: (rnd.randint(0, 1), rnd.randint(0, 1)) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(i, t, s, 1, "x") for i, t, s in rows], COLUMNS).repartition(3)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, *labels[0]), (1, None, None)], "doc_id long, quality int, toxic int")
    got = audit_text_filters(docs, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == replay(rows, labels)
    assert audit_text_filters(docs.limit(0), marks).count() == 0


def test_carry_save_counts_equal_plain_counts():
    rnd = np.random.default_rng(1)
    for rows, groups in ((0, 1), (1, 1), (2, 5), (1000, 7), (5000, 1)):
        words, group = rnd.integers(0, 1 << 32, rows, dtype=np.uint32), rnd.integers(0, groups, rows)
        plain = np.zeros((groups, 32), int)
        np.add.at(plain, group, words[:, None] >> np.arange(32, dtype=np.uint32) & 1)
        assert (position_counts(words, group, groups) == plain).all()
