"""The first part of a SentencePiece transducer: rules that rewrite the text.

A model carries its rules as a double-array trie over UTF-8 bytes, from strings
to their replacements. The trie is unrolled into a table once; a text is then
searched only where a rule can begin.
"""

from __future__ import annotations

import re

import numpy as np

SPACE = "▁"


def read_rules(charsmap: bytes) -> dict[str, str]:
    """All rules of a compiled character map."""
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4)
    texts = charsmap[4 + size:]
    follows = lambda at, unit: at ^ (unit >> 10) << ((unit & 512) >> 6)
    letters, rules = np.arange(1, 256), {}
    todo = [(b"", follows(0, int(units[0])))]
    while todo:
        key, node = todo.pop()
        places = node ^ letters
        inside = places < len(units)
        labels = units[np.where(inside, places, 0)] & (1 << 31 | 255)
        for letter in letters[inside & (labels == letters)].tolist():
            unit = int(units[node ^ letter])
            word, after = key + bytes([letter]), follows(node ^ letter, unit)
            if unit >> 8 & 1:
                begin = int(units[after]) & (1 << 31) - 1
                rules[word.decode()] = texts[begin:texts.index(b"\0", begin)].decode()
            todo.append((word, after))
    return rules


def _one_of(letters: set[str]) -> str:
    return f"[{''.join(map(re.escape, sorted(letters)))}]"


class Normaliser:
    """Rewrites a text by the longest rule at each place, then marks its spaces."""

    def __init__(self, charsmap: bytes, single_spaces: bool, space_in_front: bool):
        self.rules = read_rules(charsmap)
        self.single_spaces, self.space_in_front = single_spaces, space_in_front
        self.longest = max(map(len, self.rules), default=0)
        single, double = {k for k in self.rules if len(k) == 1}, {k for k in self.rules if len(k) > 1}
        starts = [_one_of(single)] if single else []
        if double:
            starts.append(f"{_one_of({k[0] for k in double})}(?={_one_of({k[1] for k in double})})")
        self.begin = re.compile("|".join(starts)) if starts else None

    def _rewrite(self, text: str) -> str:
        out, done = [], 0
        for found in self.begin.finditer(text):
            at = found.start()
            if at < done:
                continue
            for size in range(self.longest, 0, -1):
                if (new := self.rules.get(text[at:at + size])) is not None and at + size <= len(text):
                    out += [text[done:at], new]
                    done = at + size
                    break
        return "".join([*out, text[done:]])

    def __call__(self, text: str | None) -> str:
        """The text as the lexicon reads it; empty if nothing is left."""
        if text and self.begin:
            text = self._rewrite(text)
        if text and self.single_spaces:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return ""
        return (SPACE if self.space_in_front else "") + text.replace(" ", SPACE)
