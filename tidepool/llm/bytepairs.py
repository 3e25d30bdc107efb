"""Byte-level BPE ids of whole texts, equal to those of the ``tokenizers`` library and several times faster.

The vocabulary is read from a ``tokenizers`` JSON file and run by ``tiktoken``.
Texts that ``tiktoken`` cannot split, such as those with a million spaces in a
row, are encoded by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: The split pattern of byte-level BPE vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in such vocabularies: itself if printable, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def text_encoder(tokenizer_file: str) -> Callable[[str], bytes]:
    """Function from a text to its ids, as little-endian unsigned 32-bit numbers, without added special tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)

    @cache
    def tokenizer() -> Tokenizer:
        return Tokenizer.from_file(tokenizer_file)

    def encode_by_library(text: str) -> bytes:
        return np.array(tokenizer().encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    splitter = spec.get("pre_tokenizer") or {}
    plain = (
        spec["model"]["type"] == "BPE"
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space")
        and not spec.get("normalizer")
    )
    if not plain:
        return encode_by_library

    letters = _byte_letters()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, w)): i for w, i in spec["model"]["vocab"].items() if w not in special}
    bpe = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> bytes:
        try:
            return bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
        except ValueError:
            # The split pattern backtracks once for each character of a run of white space, up to a limit.
            return encode_by_library(text)

    return encode
