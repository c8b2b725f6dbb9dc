"""Public tokenizer files as encoders for Python workers."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to the byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tuple[tiktoken.Encoding, dict[str, int], np.dtype]:
    """The vocabulary of a byte-level ``tokenizers`` file, its added tokens, and the smallest type for its ids.

    Its ids are in merge order, so they serve as merge ranks.  The encoding knows no added
    tokens: texts are split at them first, with ``added_token_pattern``.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    for token in content["added_tokens"]:
        if token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported: {token['content']!r}")
    added = {t["content"]: t["id"] for t in content["added_tokens"]}
    to_byte = byte_characters()
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in added}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding, added, np.dtype("<u2" if max(*ranks.values(), *added.values()) < 1 << 16 else "<u4")


def added_token_pattern(added: Iterable[str]) -> re.Pattern[str]:
    """Matches each added token as one group; where several start, the longest."""
    longest_first = sorted(added, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
