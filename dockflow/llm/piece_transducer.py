"""SentencePiece encoding and decoding as a weighted transducer.

A model file is compiled into a transducer from text to piece ids. Its parts:

* the normaliser, which rewrites characters by the model's rules, writes spaces
  as U+2581 and puts one in front (see ``piece_normaliser``);
* the lexicon, whose states are the prefixes of the pieces and whose final
  arcs give an id at the piece's cost;
* byte fallback, which writes a character without a piece as its UTF-8 bytes;
* for byte-pair models, a constraint on neighbours: piece ``b`` may follow
  ``a`` only if merging the text ``ab`` from its characters gives back ``a``
  and ``b``. Such a model's encoding is the one path that the constraint
  leaves, so costs need not tell paths apart.

Encoding composes the transducer with the input and takes the path of least
total cost (the shortest path in the tropical semiring). No piece reaches over
the start of a run of spaces, so the path is put together from the paths of the
words, which every Python worker keeps.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import words
from dockflow.llm.batches import to_batch
from dockflow.llm.piece_normaliser import SPACE, Normaliser

CACHE_WORDS = 500_000
UNKNOWN_COST = 10.0
_NORMAL, _USER, _BYTE, _BPE = 1, 4, 6, 2
_RUN = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
# Outputs from here on stand for a character without a piece.
_LETTER = 1 << 20


class Lexicon:
    """Prefixes of the pieces as states. An arc is found by its state and letter
    in one sorted table, for any number of places in a text at once."""

    def __init__(self, ids: dict[str, int]):
        states = {"": 0}
        for piece in ids:
            for k in range(1, len(piece) + 1):
                states.setdefault(piece[:k], len(states))
        arcs = sorted((states[p[:-1]] << 21 | ord(p[-1]), s) for p, s in states.items() if p)
        self.keys, self.next = (np.array(c, dtype=np.int64) for c in zip(*arcs))
        self.piece = np.array([ids.get(p, -1) for p in states], dtype=np.int64)

    def pieces(self, letters: np.ndarray, room: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(length, places, ids) of all pieces that begin at each place and don't
        pass its ``room``."""
        at, state, length = np.arange(len(letters)), np.zeros(len(letters), dtype=np.int64), 0
        while len(at):
            key = state << 21 | letters[at + length]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            at, state, length = at[known], self.next[arc[known]], length + 1
            ends = self.piece[state] >= 0
            yield length, at[ends], self.piece[state[ends]]
            more = room[at] > length
            at, state = at[more], state[more]


class PieceTransducer(dict):
    """Maps a word, as normalised, to its ids as little-endian 16-bit numbers."""

    def __init__(self, model_file: str):
        super().__init__()
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        rules = model.normalizer_spec
        if len(model.pieces) > 65_536:
            raise ValueError("models of over 65,536 pieces need wider numbers")
        self.normalise = Normaliser(rules.precompiled_charsmap, rules.remove_extra_whitespaces, rules.add_dummy_prefix)
        if _BYTE not in {p.type for p in model.pieces}:
            raise ValueError("the model has no byte fallback")
        self.merges = model.trainer_spec.model_type == _BPE
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (_NORMAL, _USER)}
        if any(SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that reach over a space are not supported")
        self.score = {p.piece: p.score for p in model.pieces if p.type in (_NORMAL, _USER)}
        self.lexicon = Lexicon(ids)
        self.pieces = [p.piece for p in model.pieces]
        self.cost = np.array([0.0 if self.merges else -p.score for p in model.pieces])
        self.unknown = 0.0 if self.merges else UNKNOWN_COST - min(self.score.values())
        self.byte_ids = np.array([i for i, p in enumerate(model.pieces) if p.type == _BYTE], dtype="<u2")
        byte_of = {i: bytes([b]) for b, i in enumerate(self.byte_ids.tolist())}
        self.text = [byte_of.get(i, p.piece.replace(SPACE, " ").encode() if p.type in (_NORMAL, _USER) else b"")
                     for i, p in enumerate(model.pieces)]
        self.follows: dict[int, bool] = {}

    def _stay_apart(self, a: str, b: str) -> bool:
        """True if byte-pair merging of ``ab`` from single characters, best
        score first, ends with ``a`` and ``b``."""
        parts, border = [*a, *b], len(a) - 1
        scores = [self.score.get(x + y, -inf) for x, y in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > -inf:
            i = scores.index(best)
            if i == border:
                return False
            border -= i < border
            parts[i] += parts.pop(i + 1)
            scores.pop(i)
            if i:
                scores[i - 1] = self.score.get(parts[i - 1] + parts[i], -inf)
            if i < len(scores):
                scores[i] = self.score.get(parts[i] + parts[i + 1], -inf)
        return len(parts) == 1 + bool(a)

    def _spelled(self, arc: int) -> str:
        """The text of an arc: a piece, a character without one, or nothing."""
        return "" if arc < 0 else self.pieces[arc] if arc < _LETTER else chr(arc - _LETTER)

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pairs, place = np.unique((a + 1) << 32 | b, return_inverse=True)
        if len(self.follows) > CACHE_WORDS:
            self.follows.clear()
        known = self.follows
        for pair in pairs.tolist():
            if pair not in known:
                known[pair] = self._stay_apart(self._spelled((pair >> 32) - 1), self._spelled(pair & 0xFFFFFFFF))
        return np.array([known[p] for p in pairs.tolist()], dtype=bool)[place]

    def _arcs(self, letters: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, length and output of every arc of the composed transducer:
        pieces, and characters that are none."""
        found = [(at, np.full(len(at), n), ids) for n, at, ids in self.lexicon.pieces(letters, room)]
        alone = np.ones(len(letters), dtype=bool)
        alone[found[0][0]] = False
        alone = np.flatnonzero(alone)
        found.append((alone, np.ones(len(alone), dtype=np.int64), letters[alone] + _LETTER))
        return tuple(np.concatenate(c) for c in zip(*found))

    def encode_words(self, found: list[str]) -> list[bytes]:
        """The shortest paths of many words, place by place in all of them."""
        size = np.array([len(w) for w in found])
        first = np.cumsum(size) - size
        letters = np.frombuffer("".join(found).encode("utf-32-le"), "<u4").astype(np.int64)
        word = np.repeat(np.arange(len(found)), size)
        place = np.arange(len(letters)) - first[word]
        at, length, output = self._arcs(letters, size[word] - place)
        price = np.where(output < _LETTER, self.cost[np.minimum(output, len(self.cost) - 1)], self.unknown)
        order = np.argsort(place[at], kind="stable")
        cuts = np.flatnonzero(np.diff(place[at[order]], prepend=-1, append=-1))
        # One node before each letter of a word and one behind it.
        begin = at + word[at]
        start = first + np.arange(len(found))
        cost = np.full(len(letters) + len(found), np.inf)
        cost[start] = 0
        arrived, back = np.full(len(cost), -1), np.full(len(cost), -1)
        for a, b in zip(cuts, cuts[1:]):
            arc = order[a:b]
            total, end = cost[begin[arc]] + price[arc], begin[arc] + length[arc]
            better = total < cost[end]
            if self.merges:
                better[better] = self._may_follow(arrived[begin[arc[better]]], output[arc[better]])
            arc, end = arc[better], end[better]
            cost[end], arrived[end], back[end] = total[better], output[arc], begin[arc]
        on_path, node = np.zeros(len(cost), dtype=bool), start + size
        while len(node := node[back[node] >= 0]):
            on_path[node] = True
            node = back[node]
        path = np.flatnonzero(on_path)
        ids, owner = arrived[path], np.searchsorted(start, path, side="right") - 1
        plain = ids.astype("<u2").tobytes()
        ends = 2 * np.searchsorted(owner, np.arange(len(found) + 1))
        out = [plain[a:b] for a, b in zip(ends, ends[1:])]
        for w in np.unique(owner[ids >= _LETTER]).tolist():
            own = ids[ends[w] // 2:ends[w + 1] // 2].tolist()
            out[w] = b"".join(i.to_bytes(2, "little") if i < _LETTER else
                              self.byte_ids[list(chr(i - _LETTER).encode())].tobytes() for i in own)
        return out

    def encode_texts(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        split = [_RUN.findall(self.normalise(t)) for t in texts]
        every = dict.fromkeys(w for own in split for w in own)
        if len(self) + len(every) > CACHE_WORDS:
            self.clear()
        if new := [w for w in every if w not in self]:
            self.update(zip(new, self.encode_words(new)))
        return [np.frombuffer(b"".join(map(self.__getitem__, own)), "<u2") for own in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding put in front."""
        text = b"".join([self.text[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ") if self.normalise.space_in_front else text


@lru_cache(maxsize=2)
def transducer(model_file: str) -> PieceTransducer:
    return PieceTransducer(model_file)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a null or empty text
    has no ids. Other columns are ignored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(model_file).encode_texts
        for batch in batches:
            for part in words.slices(batch, "text"):
                ids = encode(part.column("text").to_pylist())
                ends = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "doc_id long, ids array<int>")


def describe_encoded(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode ``ids`` again: per row the number of ids, their CRC-32 as 32-bit
    numbers, and the characters and CRC-32 of the decoded text in UTF-8."""
    schema = "doc_id long, n_tokens long, ids_crc32 long, n_chars long, text_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model_file).decode
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.asarray(ids.values)
                text = decode(ids)
                rows.append((doc_id, len(ids), zlib.crc32(ids.astype("<u4")), len(text), zlib.crc32(text.encode())))
            yield to_batch(rows, schema)

    return encoded.mapInArrow(run, schema)
