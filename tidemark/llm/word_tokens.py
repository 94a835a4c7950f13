"""Token ids of a lower-case vocabulary with word ends, at the speed of a byte-level encoder.

The vocabulary is a JSON file for the ``tokenizers`` library, which tracks the
place of every character and is slow.  Here texts of ordinary Latin letters are
split into words, each closed by a line feed, which no word can hold.  A token
that ends a word is then a sequence of bytes like any other, and ``tiktoken``
merges them by the same ranks.  Other texts go through ``tokenizers``.
"""

from __future__ import annotations

import json
import re
from array import array

#: Characters of texts that are encoded fast: composed Latin letters and common signs.
UNUSUAL = re.compile("[^\t\n\r -~\xa1-\xffĀ-įı-ňŊ-ž‐-‧‰-⁞€]")
LETTERS, NUMBERS = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ž", "0-9\xb2\xb3\xb9\xbc-\xbe"
WORDS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{NUMBERS}]|[^\t\n\r {LETTERS}{NUMBERS}]+")
WORD_END = "</w>"

_encoders: dict = {}


def byte_letters() -> dict[str, int]:
    """The bytes behind the letters of byte-level vocabularies.

    Printable characters stand for themselves; the other bytes follow from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of texts as ``tokenizers`` gives them without special tokens of its own."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(vocabulary, encoding="utf-8") as described:
            content = json.load(described)
        self.exact = Tokenizer.from_file(vocabulary)
        self.added = [token["content"] for token in content["added_tokens"]]
        letters, ranks = byte_letters(), {}
        for token, rank in content["model"]["vocab"].items():
            if token not in self.added:
                word = token.removesuffix(WORD_END)
                ranks[bytes(letters[c] for c in word) + b"\n" * (word != token)] = rank
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> array:
        if UNUSUAL.search(text) or any(token in text for token in self.added):
            return array("I", self.exact.encode(text, add_special_tokens=False).ids)
        words = WORDS.findall(text.lower())
        words.append("")
        return array("I", self.fast.encode_ordinary("\n".join(words)))


def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a vocabulary file; loaded once per process."""
    if vocabulary not in _encoders:
        _encoders[vocabulary] = WordEncoder(vocabulary)
    return _encoders[vocabulary]
