"""SentencePiece BPE with seeded merge-dropout, for varied segmentations.

BPE keeps an agenda of candidate merges and carries out the best first.  With
dropout, some candidates are skipped, and the text comes out in other, mostly
shorter pieces, which still spell the same text.  Here a keyed hash of the
candidate's place decides, so a seed gives the same segmentation on any
machine and however the texts are batched; another seed gives another one.

The agendas of all words of a batch are worked off together: each step takes the
best candidate of every word, with numpy arrays in place of heaps.  Words of
hundreds of characters, which would take as many steps, have a heap of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

#: Characters (about) whose agendas are worked off together.
CALL_CHARS = 1 << 18

#: A longer word has its own heap.
LONG_WORD = 300

_NONE = np.iinfo(np.int32).max
_SLOTS = 19
_FREE = np.uint32(0xFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _skips(salt: np.ndarray, start: np.ndarray, cut: np.ndarray, end: np.ndarray, dropout: float) -> np.ndarray:
    """Whether the hash skips the merges of (start, cut) with (cut, end); places count with ``salt``."""
    named = _mix(salt + (start + cut + end).astype(np.uint64))
    named = named + (cut - start).astype(np.uint64) * np.uint64(65537) + (end - cut).astype(np.uint64)
    return _mix(named) < np.uint64(min(dropout, 1) * (2**64 - 2**11))


class PairTable:
    """Which pairs of pieces merge: their rank (lower is better) and the merged piece."""

    def __init__(self, pairs: dict[int, tuple[int, int]]):
        self.known = pairs
        self.keys = np.full(1 << _SLOTS, _FREE)
        self.rank = np.full(1 << _SLOTS, _NONE, np.int32)
        self.piece = np.zeros(1 << _SLOTS, np.int32)
        for key, (rank, piece) in pairs.items():
            slot = int(self._slot(np.array([key], np.uint32))[0])
            while self.keys[slot] != _FREE:
                slot = (slot + 1) % (1 << _SLOTS)
            self.keys[slot], self.rank[slot], self.piece[slot] = key, rank, piece

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint32(2654435769)) >> np.uint32(32 - _SLOTS)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; negative ids never merge."""
        keys = (left.astype(np.uint32) << np.uint32(16)) | right.astype(np.uint32)
        slots = self._slot(keys)
        at = self.keys[slots]
        rest = np.flatnonzero((at != keys) & (at != _FREE))
        while len(rest):
            slots[rest] = (slots[rest] + 1) % (1 << _SLOTS)
            at = self.keys[slots[rest]]
            rest = rest[(at != keys[rest]) & (at != _FREE)]
        known = (self.keys[slots] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[slots], _NONE), self.piece[slots]


class Segmenter:
    """Encodes and decodes texts with a SentencePiece BPE model."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        plain = {model.id_to_piece(i): i for i in range(n)
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        order = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain.values()}, reverse=True))}
        self.pairs = PairTable({plain[p[:k]] << 16 | plain[p[k:]]: (order[model.get_score(i)], i)
                                for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain})
        #: A character without a piece, and the space mark itself, are written in bytes: -1 - code point.
        self.piece_of = -1 - np.arange(0x110000, dtype=np.int32)
        for piece, i in plain.items():
            if len(piece) == 1 and piece != SPACE:
                self.piece_of[ord(piece)] = i
        self.space = self.piece_of[ord(" ")] = plain[SPACE]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.spelled = [model.id_to_piece(i).replace(SPACE, " ").encode() for i in range(n)]
        for b, i in enumerate(self.bytes.tolist()):
            self.spelled[i] = bytes([b])

    def encode(self, texts: list[str], keys: list[int], dropout: float, seed: int) -> list[np.ndarray]:
        """Piece ids of each text; ``keys`` tell texts apart in the hash."""
        marked = [" " + t if t else "" for t in texts]
        sizes = np.array([len(t) for t in marked], np.int64)
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(points):
            return [np.empty(0, np.int32) for _ in texts]
        piece = self.piece_of[points]
        ends = np.cumsum(sizes)
        new_text = np.zeros(len(points), bool)
        new_text[(ends - sizes)[sizes > 0]] = True
        spaces = piece == self.space
        # No piece has a space after another character, so words never merge.
        word = np.cumsum(new_text | (spaces & ~np.r_[False, spaces[:-1]]))
        of_text = _mix(np.array(keys, np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64))
        salt = np.repeat(of_text - (ends - sizes).astype(np.uint64) * np.uint64(3), sizes)
        piece, place = self._merge(piece, word, salt, dropout)
        cuts = np.searchsorted(place, ends[:-1])
        return [self._in_bytes(x) for x in np.split(piece, cuts)]

    def _candidates(self, piece, place, end, word, salt, at, dropout):
        """Rank and merged piece of the pairs (at, at + 1); the hash skips some for good."""
        rank, merged = self.pairs.find(piece[at], piece[at + 1])
        rank[word[at] != word[at + 1]] = _NONE
        if dropout > 0:
            some = np.flatnonzero(rank != _NONE)
            i = at[some]
            skipped = _skips(salt[i], place[i], place[i + 1], end[i + 1], dropout)
            rank[some[skipped]] = _NONE
        return rank, merged

    def _merge(self, piece, word, salt, dropout) -> tuple[np.ndarray, np.ndarray]:
        n = len(piece)
        place, end = np.arange(n), np.arange(1, n + 1)
        rank, merged = np.full(n, _NONE, np.int32), np.zeros(n, np.int32)
        at = np.arange(n - 1)
        rank[:-1], merged[:-1] = self._candidates(piece, place, end, word, salt, at, dropout)
        done_piece, done_place = [], []
        sizes = np.bincount(word)
        long = sizes[word] > LONG_WORD
        if long.any():
            for w in np.flatnonzero(sizes > LONG_WORD).tolist():
                a, b = np.searchsorted(word, [w, w + 1])
                found = self._merge_long(piece[a:b], rank[a:b], merged[a:b], int(a), salt[a:a + 1], dropout)
                done_piece.append(found[0])
                done_place.append(found[1])
            piece, place, end, word, salt, rank, merged = (
                x[~long] for x in (piece, place, end, word, salt, rank, merged))
        while len(piece):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat(rank, first)
            busy = np.repeat(best != _NONE, size)
            if not busy.all():
                done_piece.append(piece[~busy])
                done_place.append(place[~busy])
                best = np.repeat(best, size)[busy]
                piece, place, end, word, salt, rank, merged = (
                    x[busy] for x in (piece, place, end, word, salt, rank, merged))
                if not len(piece):
                    break
            else:
                best = np.repeat(best, size)
            hit = np.flatnonzero(rank == best)
            hit = hit[np.r_[True, word[hit[1:]] != word[hit[:-1]]]]
            piece[hit], end[hit] = merged[hit], end[hit + 1]
            keep = np.ones(len(piece), bool)
            keep[hit + 1] = False
            hit = hit - np.arange(len(hit))
            piece, place, end, word, salt, rank, merged = (
                x[keep] for x in (piece, place, end, word, salt, rank, merged))
            for near in (hit - 1, hit):
                rank[near[near >= 0]] = _NONE
                near = near[(near >= 0) & (near < len(piece) - 1)]
                rank[near], merged[near] = self._candidates(piece, place, end, word, salt, near, dropout)
        piece, place = np.concatenate(done_piece), np.concatenate(done_place)
        order = np.argsort(place)
        return piece[order], place[order]

    def _merge_long(self, piece, rank, merged, start: int, salt, dropout) -> tuple[np.ndarray, np.ndarray]:
        """The same merges for one word, which begins at ``start``."""
        n, piece = len(piece), piece.tolist()
        before, after, end = list(range(-1, n - 1)), list(range(1, n + 1)), list(range(1, n + 1))
        agenda = [(r, i, i + 1, i + 2, m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist())) if r != _NONE]
        heapify(agenda)

        def offer(a: int, b: int) -> None:
            if a < 0 or b >= n or piece[a] < 0 or piece[b] < 0:
                return
            found = self.pairs.known.get(piece[a] << 16 | piece[b])
            if found and not (dropout > 0 and _skips(salt, *(np.array([start + x]) for x in (a, b, end[b])), dropout)[0]):
                heappush(agenda, (found[0], a, b, end[b], found[1]))

        while agenda:
            _, a, b, stop, into = heappop(agenda)
            if end[a] != b or end[b] != stop:
                continue  # one of the two has merged meanwhile
            piece[a], end[a], end[b], after[a] = into, stop, -1, after[b]
            if after[a] < n:
                before[after[a]] = a
            offer(before[a], a)
            offer(a, after[a])
        left = [i for i in range(n) if end[i] >= 0]
        return np.array([piece[i] for i in left], np.int32), np.array(left) + start

    def _in_bytes(self, piece: np.ndarray) -> np.ndarray:
        odd = np.flatnonzero(piece < 0)
        if not len(odd):
            return piece
        parts, at = [], 0
        for i in odd.tolist():
            raw = chr(-1 - int(piece[i])).encode("utf-8", "surrogatepass")
            parts += [piece[at:i], self.bytes[list(raw)]]
            at = i + 1
        return np.concatenate([*parts, piece[at:]])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the space that encoding puts before it."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:].decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def load_segmenter(path: str) -> Segmenter:
    """The segmenter of a model file, built once by each Python worker."""
    return Segmenter(path)


def segment(docs: DataFrame, model_path: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) with merge-dropout.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit, little-endian)
    and ``lossless`` (the ids decode to the text).  Null and empty texts have no
    ids.  Rows with the same key and text are segmented alike, null keys
    included; with ``dropout`` 0 the ids are the model's own.  Other columns
    are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    key_type = rows.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = load_segmenter(model_path)
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                keys, texts, held = [], [], 0
                while at < batch.num_rows and (not texts or held < CALL_CHARS):
                    keys.append(batch.column("doc_id")[at].as_py())
                    texts.append(batch.column("text")[at].as_py())
                    held, at = held + len(texts[-1]), at + 1
                found = segmenter.encode(texts, [xxh64_intdigest(str(k)) for k in keys], dropout, seed)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, batch.column("doc_id").type), pa.array([len(x) for x in found], pa.int64()),
                     pa.array([x.astype("<u4").tobytes() for x in found], pa.binary()),
                     pa.array([segmenter.decode(x) == t for x, t in zip(found, texts)], pa.bool_())],
                    names=["doc_id", "n_tokens", "ids", "lossless"])

    return rows.mapInArrow(encode, f"doc_id {key_type}, n_tokens long, ids binary, lossless boolean")
