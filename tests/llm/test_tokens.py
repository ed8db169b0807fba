"""Token operators against the tokenizers library, exact round trips and a
brute-force longest match. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from prospecta.llm import bpe, piece_counts, token_files
from prospecta.llm.vocabulary import Vocabulary, tokenizer_json

TEXTS = [
    None, "", " ", "\n\n", "It's  the y'all're  12³ cafés…", "tab\t\tend ", "  lead", "x" * 3000, "ab" * 400 + "é",
    "a<|endoftext|> b<|endoftext|>", "<|endof", "text|>", "日本語 テキスト 🙂👍🏽", "\x1c \x85　 'S 'll'lll", "same", "same",
]


@pytest.fixture(scope="module")
def vocabulary_text():
    return tokenizer_json()


@pytest.fixture(scope="module")
def expected(vocabulary_text):
    return [e.ids for e in Tokenizer.from_str(vocabulary_text).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


def test_ids_equal_the_library_and_decode_to_the_text(docs, vocabulary_text, expected):
    rows = {r.doc_id: r for r in bpe.encode_and_decode(docs, vocabulary_text).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected[i]
        assert rows[i].decoded == (text or "")


def test_long_words_merge_as_short_ones_do(vocabulary_text):
    merge = bpe.WordMerger(Vocabulary(vocabulary_text))
    rnd = random.Random(3)
    for _ in range(300):
        parts = [merge.byte_ids[rnd.choice(b" theraning")] for _ in range(rnd.randint(0, 60))]
        assert merge._scan(list(parts)) == merge._heap(list(parts))


def test_files_give_back_every_document_in_order(spark, docs, vocabulary_text, expected, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "tokens"), vocabulary_text)
    start = 0
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "tokens")).collect())
    assert len(rows) == len(TEXTS)
    for row, ids in zip(rows, expected):
        ids = np.array([*ids, token_files.END_ID], "<u4")
        assert (row.start, zlib.crc32(row.ids)) == (start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, docs, vocabulary_text, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "tokens"), vocabulary_text)
    assert token_files.read_token_files(spark, str(tmp_path / "tokens")).count() == 0
    assert bpe.encode_and_decode(docs.limit(0), vocabulary_text).count() == 0


@pytest.mark.parametrize("high", [3, 300, 70_000, 1 << 32])
def test_any_token_is_read_by_itself(high):
    ids = np.random.default_rng(1).integers(0, high, 3000, dtype=np.uint64).astype(np.uint32)
    levels = token_files.pack(ids)
    assert token_files.unpack(levels).tolist() == ids.tolist()
    assert [token_files.token_at(levels, i) for i in range(3000)] == ids.tolist()


def _longest_match(word: bytes, vocabulary: set[bytes]) -> int:
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in vocabulary), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_counts_equal_a_brute_force_longest_match():
    rnd = random.Random(1)
    letters = lambda low, high: bytes(rnd.choice(b"abc") for _ in range(rnd.randint(low, high)))
    for _ in range(200):
        vocabulary = {letters(1, 6) for _ in range(rnd.randint(1, 12))}
        count = piece_counts.PieceCounter(list(vocabulary))
        for word in (letters(0, 12) for _ in range(40)):
            assert count(word) == _longest_match(word, vocabulary)


def test_counts_of_a_column(docs, vocabulary_text):
    rows = docs.select("doc_id", piece_counts.count_pieces(docs["text"], vocabulary_text).alias("n")).collect()
    counts = {r.doc_id: r.n for r in rows}
    assert counts[0] == counts[1] == 0 and counts[14] == counts[15] == 1
