"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of the 50k family.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a ``tokenizers`` JSON file as an encoder that gives the same ids about three times as fast.

    A worker loads each file once.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    # Byte-level files write each byte as a printable character: printable Latin-1 stands for
    # itself, the other bytes follow from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = sorted(set(range(256)) - set(plain))
    byte_of = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(shifted)}
    ranks = {
        bytes(byte_of[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The vocabulary as its own, slower library reads it."""
    return Tokenizer.from_file(path)


def encode(path: str, text: str) -> bytes:
    """The ids of ``text`` as little-endian unsigned 32-bit integers."""
    try:
        ids = load_encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The fast encoder's pattern gives up on about a million white space characters in a row.
        ids = np.array(load_tokenizer(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()
