"""Reading byte-level BPE tokenizer files (the ``tokenizers`` JSON format)."""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np

BYTE_BPE_FILE = "byte_bpe_50k.json"


@cache
def byte_symbols() -> str:
    """The printable character that stands for each of the 256 bytes in the
    file: visible Latin-1 characters stand for themselves, and the others
    take the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


def tokenizer_json(path: str | None = None) -> str:
    """Text of a tokenizer file; by default the byte-level one in the folder
    that the environment variable TOKENIZER_DIR names.

    The driver reads it and tasks get it with their code (1.5 MB), so executors
    need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_FILE), encoding="utf-8") as file:
        return file.read()


def to_bytes(token: str) -> bytes:
    """Bytes that a vocabulary entry stands for."""
    return bytes(map(byte_symbols().index, token))


class Vocabulary:
    """Parsed tokenizer file: token bytes by id, merges by rank, special strings."""

    def __init__(self, text: str):
        content = json.loads(text)
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ids = ids
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in content["model"]["merges"]]
        place = {c: b for b, c in enumerate(byte_symbols())}
        by_id = {i: bytes(place[c] for c in token) for token, i in ids.items()}
        by_id |= {i: token.encode() for token, i in self.special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
