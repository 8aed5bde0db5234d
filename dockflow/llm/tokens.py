"""Token ids of whole texts.

Byte-pair encoders split a text into words before they merge, so a text's ids
are the ids of its words put together. Where a word's ids don't depend on the
space before it, each Python worker keeps the words it has met, which makes the
cost of a text follow its new words. The ids equal those of the ``tokenizers``
library for the whole text. Strings of special tokens that occur in a text are
ordinary text.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache
from struct import pack

import numpy as np

CACHE_WORDS = 600_000

MOST_SPACES = 50_000

_MARKS = ".,;:!?"
_LONG_GAP = re.compile(r"\s{%d}" % MOST_SPACES)
# How byte-level encoders split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: next(others) for b in range(256) if b not in plain}


_BYTE_LETTERS = _byte_letters()


class _Encoder(dict):
    """Maps a word to its ids as little-endian 16-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        if self.tokenizer.get_vocab_size() > 65_536:
            raise ValueError("vocabularies of over 65,536 ids need wider numbers")
        self.merge = self.tokenizer.model.tokenize

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u2").tobytes()

    def merged(self, text: str) -> bytes:
        """Ids of one run of printable letters or marks, which the encoder never
        splits."""
        spelled = text if text.isascii() else text.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [t.id for t in self.merge(spelled)]
        return pack(f"<{len(ids)}H", *ids)

    def keep(self, word, ids: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[word] = ids
        return ids


def _plain(word: str) -> bool:
    """Latin-1 letters, whose case and composition are settled."""
    return word.isalpha() and (word.isascii() or max(word) < "Ā")


class WordEncoder(_Encoder):
    """For encoders that drop white space and fold case."""

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text[:-1] if text[-1] in _MARKS else text
        if _plain(core):
            ids = self.merged(core.lower()) + (self.merged(text[-1]) if core != text else b"")
        else:
            ids = self.whole(text)
        return self.keep(word, ids)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().lower().split()))


class SpacedEncoder:
    """For byte-level encoders that join a word with the space before it.

    ``tiktoken`` merges the pairs of the same vocabulary to the same ids in a
    third of the time. A vocabulary whose ids don't follow its merges goes through
    ``tokenizers``, and so does a text with a gap too long for ``tiktoken``.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        bytes_of = {chr(_BYTE_LETTERS.get(b, b)): b for b in range(256)}
        merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks = {bytes(bytes_of[c] for c in word): model["vocab"][word] for word in [*bytes_of, *merged]}
        in_order = [model["vocab"][word] for word in merged] == list(range(256, 256 + len(merged)))
        self.fast = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}) if in_order else None

    @cached_property
    def plain(self) -> _Encoder:
        return _Encoder(self.path)

    def encode(self, text: str | None) -> bytes:
        text = text or ""
        if self.fast and (len(text) < MOST_SPACES or not _LONG_GAP.search(text)):
            return np.array(self.fast.encode_ordinary(text), dtype="<u2").tobytes()
        return self.plain.whole(text)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a vocabulary file that drops white space."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def spaced_encoder(path: str) -> SpacedEncoder:
    """The process's encoder for a byte-level vocabulary file."""
    return SpacedEncoder(path)
