"""Token ids of a byte-level BPE vocabulary, read from its ``tokenizers`` file."""

from __future__ import annotations

import json

import tiktoken

VOCABULARY = "byte_bpe_50k.json"
#: How the vocabulary's pre-tokenizer splits a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable bytes for themselves, the rest from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary file at ``path``, giving the ids that ``tokenizers`` gives, several times faster.

    Its ids rise in merge order, so an id is also the rank of its merge.
    Special strings in a text become their special ids, as that library does
    by default.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in piece): i for piece, i in content["model"]["vocab"].items() if piece not in special
    }
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of a whole text; null counts as empty."""
    if not text:
        return []
    if any(s in text for s in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)
