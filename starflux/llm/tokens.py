"""Token ids of a public byte-level vocabulary, for texts of any length and content."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k"
SPECIAL = "<|endoftext|>"

# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern above can't take in white space of any length, so long runs are cut out first.
_LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


@lru_cache(maxsize=2)
def ranks(folder: str) -> dict[bytes, int]:
    """The bytes of every token, with its id."""
    with open(os.path.join(folder, VOCABULARY + ".tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (x.split() for x in lines if x.strip())}


@lru_cache(maxsize=4)
def _encoding(folder: str, split: str) -> tiktoken.Encoding:
    known = ranks(folder)
    return tiktoken.Encoding(VOCABULARY, pat_str=split, mergeable_ranks=known, special_tokens={SPECIAL: len(known)})


def token_ids(text: str, folder: str, special: bool = True) -> np.ndarray:
    """The text's token ids; no special tokens are added.

    With ``special``, one written in the text counts as such, otherwise as plain text.
    """
    usual, whole = _encoding(folder, SPLIT), _encoding(folder, r"(?s:.+)")
    allowed = "all" if special else set()
    parts, at = [], 0
    for blank in _LONG_BLANK.finditer(text):
        # The last blank before a word belongs to the word.
        last = blank.end() == len(text) or (special and text.startswith(SPECIAL, blank.end()))
        end = blank.end() if last else blank.end() - 1
        parts += [usual.encode_to_numpy(text[at:blank.start()], allowed_special=allowed, disallowed_special=()),
                  whole.encode_to_numpy(text[blank.start():end], disallowed_special=())]
        at = end
    parts.append(usual.encode_to_numpy(text[at:], allowed_special=allowed, disallowed_special=()))
    return np.concatenate(parts).astype("<u4")
