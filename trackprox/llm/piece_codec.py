"""Encode texts to the pieces of a SentencePiece BPE model, and decode them.

Words of a batch that are new to the task are joined to one text with a suffix array. A binary
search for every piece gives all places where it occurs: the edges of a graph from each word's
begin to its end. Edges are relaxed in order of position. An edge counts only if merging would
leave its piece beside the one before; exactly one path to each place then remains, and it is the
encoding that the model's merges give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackprox.llm.suffix_array import occurrences, suffix_order
from trackprox.llm.text_bytes import slices, with_columns

#: A word with the spaces before it; no piece goes beyond one.
_WORD = re.compile(" +[^ ]*")
#: Text encoded at once, new words in one suffix array, and words a task remembers.
TEXT_BYTES = 1 << 21
LEARNED = 1 << 15
REMEMBERED = 300_000
_NEVER = 1 << 40


class Pieces(NamedTuple):
    """A model's pieces by id, spaces written as such, ``None`` for control pieces; the ids of
    its 256 single-byte pieces; and how late a piece is merged."""

    text: list[str | None]
    byte: list[int]
    late: list[float]


def load_pieces(path: str | None = None) -> Pieces:
    """Read a SentencePiece BPE model with byte pieces (default: the one in TOKENIZER_DIR)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
    return Pieces([None if special[i] else model.id_to_piece(i).replace("▁", " ")
                   for i in ids], [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                  [-model.get_score(i) for i in ids])


class Encoder:
    """Encodes words and remembers those it has seen, up to ``REMEMBERED``."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.late = {t: pieces.late[i] if len(t) > 1 else -1.0
                     for i, t in enumerate(pieces.text) if t is not None}
        self.id = {t: i for i, t in enumerate(pieces.text) if t is not None}
        self.known: dict[str, bytes] = {}
        self.beside: dict[int, bool] = {}
        self.sides: dict[str, tuple] = {}

    def _side(self, piece: str) -> tuple[list, list]:
        """The parts at the begin and at the end of a piece while it is merged, each with the time
        when it comes and when it goes."""
        if piece in self.sides:
            return self.sides[piece]
        parts, come = list(piece), 0.0
        first, last = [(parts[0], -1.0)], [(parts[-1], -1.0)]
        while len(parts) > 1:
            come, k = min((self.late.get(a + b, _NEVER), k)
                          for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            if come == _NEVER:
                break
            for side, part in ((first, parts[0]), (last, parts[-1])):
                if side[-1][0] != part:
                    side.append((part, come))
        timed = tuple([(part, at, side[k + 1][1] if k + 1 < len(side) else _NEVER)
                       for k, (part, at) in enumerate(side)] for side in (first, last))
        self.sides[piece] = timed
        return timed

    def _stay(self, left: str, right: str) -> bool:
        """Whether merging leaves the two pieces side by side."""
        for a, a_come, a_go in self._side(left)[1]:
            for b, b_come, b_go in self._side(right)[0]:
                if max(a_come, b_come) < min(a_go, b_go):
                    merged = self.late.get(a + b)
                    # Of equal merges the left one is first.
                    if merged is not None and (merged < a_go and merged <= b_go):
                        return False
        return True

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them."""
        odd = sorted(set("".join(words)) - self.id.keys())
        names = [*self.id, *odd]
        ids = [*self.id.values(), *range(len(self.pieces.text), len(self.pieces.text) + len(odd))]
        text = dict(zip(ids, names))
        data = np.frombuffer("\0".join([*words, ""]).encode(), np.uint8)
        patterns = [x.encode() for x in names]
        order, _ = suffix_order(data, max(map(len, patterns)))
        low, high = occurrences(data, order, patterns)
        count = high - low
        begin = order[np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)]
        end = begin + np.repeat([len(x) for x in patterns], count)
        piece = np.repeat(ids, count)
        by = np.argsort(begin, kind="stable")
        length = np.array([len(w.encode()) + 1 for w in words])
        starts = np.cumsum(length) - length
        last, back = [None] * (len(data) + 1), [0] * (len(data) + 1)
        for s in starts.tolist():
            last[s] = -1
        beside, plain = self.beside, len(self.pieces.text)
        for s, e, p in zip(begin[by].tolist(), end[by].tolist(), piece[by].tolist()):
            before = last[s]
            if before is None:
                continue
            if before >= 0 and before < plain and p < plain:
                pair = before << 20 | p
                stay = beside.get(pair)
                if stay is None:
                    stay = beside[pair] = self._stay(text[before], text[p])
                if not stay:
                    continue
            last[e], back[e] = p, s
        for word, s, size in zip(words, starts.tolist(), length.tolist()):
            at, out = s + size - 1, []
            while at > s:
                p = last[at]
                out += [p] if p < plain else [self.pieces.byte[b] for b in text[p].encode()[::-1]]
                at = back[at]
            self.known[word] = np.array(out[::-1], np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        split = [_WORD.findall(f" {t}") if t else [] for t in texts]
        new = sorted(set().union(*split) - self.known.keys())
        for k in range(0, len(new), LEARNED):
            self.learn(new[k:k + LEARNED])
        known = self.known.__getitem__
        out = [b"".join(map(known, words)) for words in split]
        # The words met first stay: they are the common ones.
        for word in new[:max(0, len(self.known) - REMEMBERED)]:
            del self.known[word]
        if len(self.beside) > REMEMBERED:
            self.beside.clear()
            self.sides.clear()
        return out


_encoders: dict[int, Encoder] = {}


def _encode(pieces: Pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What earlier jobs of this worker process no longer need goes back to the system.
        pa.default_memory_pool().release_unused()
        # One encoder for all tasks of a worker process.
        key = hash((len(pieces.text), pieces.text[-1], tuple(pieces.late[:1000])))
        if key not in _encoders:
            _encoders[key] = Encoder(pieces)
        encoder = _encoders[key]
        for batch in slices(batches, "text", TEXT_BYTES):
            found = encoder.encode(batch["text"].to_pylist())
            at = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(at, ids)],
                                             [*batch.schema.names, "piece_ids"])

    return run


def _decode(pieces: Pieces):
    table = [b"" if t is None else t.encode() for t in pieces.text]
    for b, i in enumerate(pieces.byte):
        table[i] = bytes([b])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else
                     b"".join(map(table.__getitem__, x.tolist()))[1:].decode(errors="replace")
                     for x in (v.values and v.values.to_numpy() for v in batch["piece_ids"])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    return run


def encode(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``documents`` with ``piece_ids``, the ids of each whole text; null and empty texts have
    none. A column of that name is replaced; all others stay."""
    documents = documents.drop("piece_ids")
    return documents.mapInArrow(_encode(pieces), with_columns(documents, "piece_ids array<int>"))


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``piece_ids`` stand for."""
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(pieces), with_columns(encoded, "decoded string"))
