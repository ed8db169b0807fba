"""Near-duplicates, repeated lines, passages and benchmark text against
brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from prospecta.llm import decontaminate, line_dedup, shingle_join

SCHEMA = "doc_id long, text string, ids string, component_id string, n_words int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)


def words_of(text, separator=r"[\x20\x09-\x0D]+"):
    return [w for w in re.split(separator, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def near_copies(rnd, base, edits):
    out = list(base)
    for _ in range(edits):
        out[rnd.randrange(len(out))] = f"new{rnd.randrange(10 ** 6)}"
    return " ".join(out)


def test_groups_equal_brute_force(spark):
    rnd = random.Random(5)
    rows = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one Two"), (1004, "ONE two"), (1005, "one two three"), (None, "a b c d e f")]
    for family in range(12):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.randint(5, 120))]
        rows += [(8 * family + i, near_copies(rnd, base, rnd.randint(0, 4))) for i in range(8)]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := words_of(t)) else set() for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None), default=None) for g in group}
    got = shingle_join.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        rows[i][0]: (len(sets[i]), lowest[g]) for i, g in enumerate(group)}
    assert sum(r.is_first for r in got) == len(set(group))


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def _edited(rnd, text, most=3, letters="abcé"):
    out = list(text)
    for _ in range(rnd.randint(0, most)):
        i = rnd.randint(0, len(out))
        out[i:i + rnd.randint(0, 1)] = [rnd.choice(letters)] * rnd.randint(0, 1)
    return "".join(out)


def test_banded_distance_equals_the_full_table():
    rnd = random.Random(2)
    for _ in range(5000):
        a = "".join(rnd.choice("abc") for _ in range(rnd.randint(0, 9)))
        b = _edited(rnd, a, 4, "abc")
        assert line_dedup.within_edits(a, b) == (_edits(a, b) <= line_dedup.MOST_EDITS)


def test_lines_equal_brute_force(spark):
    rnd = random.Random(4)
    base = ["".join(rnd.choice("abcdé ") for _ in range(rnd.randint(20, 50))) for _ in range(12)]
    short = ["Menu", "menu", "é.", "x" * 19, "x" * 18, "", " \t", "\u3000\xa0", "\x1c"]
    line = lambda: rnd.choice(short) if rnd.random() < 0.3 else _edited(rnd, rnd.choice(base))
    rows = [(i, "\n".join(line() for _ in range(rnd.randint(0, 6)))) for i in range(60)] + [(99, None)]
    seen, expected = [], {99: None}
    for doc_id, text in rows[:-1]:
        stay = []
        for line in text.split("\n"):
            most = line_dedup.MOST_EDITS if len(line) >= line_dedup.LEAST_CHARS else 0
            if line in ("", " \t", "\u3000\xa0") or all(_edits(line, s) > (most if len(s) >= line_dedup.LEAST_CHARS else 0) for s in seen):
                stay.append(line)
            seen.append(line)
        expected[doc_id] = "\n".join(stay)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()} == expected


def test_lines_are_filed_in_batches_of_bounded_size():
    texts = ["\n".join(f"line {i} of text {d} is made up" for i in range(5000)) for d in range(3)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [0, 1, 2], "row_key": [7, 8, 9], "text": texts})
    filed = list(line_dedup._filed_lines(iter([batch, batch.slice(0, 0)])))
    assert max(b.num_rows for b in filed) <= line_dedup.FILED_AT_ONCE
    places = [place for b in filed for place in zip(b["doc_id"].to_pylist(), b["number"].to_pylist())]
    assert places == [(d, i) for d in range(3) for i in range(5000)]


@pytest.mark.parametrize("letters", ["a b c É é dd", "a b"])
def test_benchmark_hits_equal_brute_force(spark, letters):
    rnd = random.Random(3)
    text = lambda sizes: " ".join(rnd.choice(letters.split()) for _ in range(rnd.choice(sizes)))
    rows = [(i, text(range(60))) for i in range(80)] + [(300, None), (301, "")]
    items = [(i, text([0, 3, 7, 9, 10, 12, 25])) for i in range(8)]
    got = decontaminate.benchmark_hits(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, t in items:
        w = words_of(t, decontaminate.SEPARATORS)
        size = min(10, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    expected = {}
    for doc_id, t in rows:
        w, hit, found = words_of(t, decontaminate.SEPARATORS), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= names
        expected[doc_id] = len(w), len(hit), sorted(found)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
