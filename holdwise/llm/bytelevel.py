"""Byte-level byte-pair encoding of any text, from a ``tokenizers`` JSON file."""

from __future__ import annotations

import json
import os
import re

# How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = 50_000
_LONG_BLANK = re.compile(r"(?<!\s)\s{%d}" % LONG_BLANK)
_ENCODERS: dict[int, ByteLevelEncoder] = {}


def byte_of_character() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 stands for itself, other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Ids of a text without special tokens; their strings inside a text are ordinary text.

    ``tiktoken`` encodes, as it is several times faster than ``tokenizers`` and gives the same ids.
    It fails on very long runs of white space, so texts with one go to ``tokenizers``.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
        self.source, self.patient = tokenizer_json, None
        parsed = json.loads(tokenizer_json)
        special = {t["content"] for t in parsed["added_tokens"]}
        value = byte_of_character()
        ranks = {bytes(value[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.token = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.token[i] = token

    def ids(self, text: str) -> list[int]:
        if len(text) < LONG_BLANK or not _LONG_BLANK.search(text):
            return self.fast.encode_ordinary(text)
        if self.patient is None:
            from tokenizers import Tokenizer
            self.patient = Tokenizer.from_str(self.source)
            self.patient.encode_special_tokens = True
            self.patient.no_truncation()
            self.patient.no_padding()
        return self.patient.encode(text, add_special_tokens=False).ids


def encoder(tokenizer_json: str) -> ByteLevelEncoder:
    """The encoder of this worker process."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS[key] = ByteLevelEncoder(tokenizer_json)
    return _ENCODERS[key]
