"""Token ids of byte-level BPE vocabularies, without loss for any text."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

from kestrel.llm.bpe import byte_symbols

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def byte_level_encoder(path: str) -> tiktoken.Encoding:
    """Encoder for a ``tokenizers`` JSON file of the byte-level kind, whose merges are in order of id.

    ``encode_ordinary`` takes special tokens in a text for plain text; ``encode`` with
    ``allowed_special="all"`` gives them their own ids.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {s: b for b, s in enumerate(byte_symbols())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in special}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
