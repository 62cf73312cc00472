"""SentencePiece encoding and decoding by suffix-array matching.

The texts of a batch are cut into units that no piece crosses (a word with the
white space before it). The distinct units are joined into one string, whose
suffixes are sorted. A binary search for every piece of the vocabulary gives
the range of suffixes that start with it: all its occurrences. Each occurrence
is an edge between two positions. Edges are sorted by where they end, then
relaxed in that order: a position takes the one edge whose piece may follow the
piece chosen where the edge starts.

"May follow" is what makes the result equal byte-pair merging: two adjacent
pieces stay apart if no merge across their border would have come before the
merges that formed them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_BATCH_CHARS = 300_000
_CHARS_TOGETHER = 2_000_000
_CACHED_UNITS = 300_000
_CACHED_LENGTH = 40  # longer units seldom come again
_NEVER = np.iinfo(np.int64).max


@dataclass
class PieceVocabulary:
    """Pieces of a byte-pair SentencePiece model, in a form quick to match.

    Tables are indexed by piece id; ``len(texts)`` stands for a character that
    no piece holds, which is written as its UTF-8 bytes.
    """

    texts: list[str]  # what each id decodes to, SPACE for a blank
    byte_ids: np.ndarray  # id of each byte's piece
    byte_of: dict[int, int]
    matched: np.ndarray  # ids of pieces that occur in texts, in order of text
    order: np.ndarray  # when a piece is merged; -1 for single characters
    left: np.ndarray
    right: np.ndarray
    pairs: np.ndarray  # first piece * size + second piece, sorted
    pair_order: np.ndarray
    _known: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        keys = [self.texts[i] for i in self.matched]
        self._width = max(map(len, keys)) + 1
        self._low = np.array(keys, dtype=f"<U{self._width}")
        self._high = np.array([k + "\U0010ffff" for k in keys], dtype=f"<U{self._width}")
        self._length = np.array([len(t) for t in self.texts] + [1])
        self._unit = _unit_pattern(keys)
        self._is_byte = np.zeros(len(self.texts), dtype=bool)
        self._is_byte[list(self.byte_of)] = True

    def __getstate__(self) -> dict:
        names = ("texts", "byte_ids", "byte_of", "matched", "order", "left", "right", "pairs", "pair_order")
        return {n: getattr(self, n) for n in names}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, _known={})
        self.__post_init__()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Piece ids of each text; none for NULL and empty texts."""
        return [ids for together in _slices(texts) for ids in self._encode(together)]

    def _encode(self, texts: list[str | None]) -> list[np.ndarray]:
        cut = [self._unit.findall((SPACE + t).replace(" ", SPACE)) if t else [] for t in texts]
        if len(self._known) > _CACHED_UNITS:
            # The units met first are mostly the common ones.
            self._known = dict(islice(self._known.items(), _CACHED_UNITS // 2))
        new = list(set().union(*cut).difference(self._known))
        at = 0
        while at < len(new):
            end, size = at, 0
            while end < len(new) and (size == 0 or size + len(new[end]) <= _BATCH_CHARS):
                size, end = size + len(new[end]), end + 1
            self._known.update(zip(new[at:end], self._match(new[at:end]), strict=True))
            at = end
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, units)), dtype=np.int32) for units in cut]
        for unit in new:
            if len(unit) > _CACHED_LENGTH:
                del self._known[unit]
        return ids

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that some piece ids stand for."""
        ids = np.asarray(ids, dtype=np.int64)
        if self._is_byte[ids].any():
            raw = b"".join(bytes([self.byte_of[i]]) if i in self.byte_of else self.texts[i].encode() for i in ids.tolist())
            text = raw.decode("utf-8", "replace")
        else:
            text = "".join(map(self.texts.__getitem__, ids.tolist()))
        return text.replace(SPACE, " ")[1:]

    def _match(self, units: list[str]) -> list[bytes]:
        """Piece ids of each unit, as the bytes of 32-bit numbers."""
        text = "".join(units)
        ends = np.cumsum([len(u) for u in units])
        starts = np.concatenate([[0], ends[:-1]])
        from_, piece = self._edges(text, starts, ends)
        chosen = self._relax(from_, piece, starts, ends)
        return self._walk_back(text, chosen, starts, ends)

    def _edges(self, text: str, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every piece inside a unit: start and piece."""
        codes = np.frombuffer((text + "\0" * self._width).encode("utf-32-le"), dtype=np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self._width)[: len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"<U{self._width}").ravel()
        array = np.argsort(suffixes)
        suffixes = suffixes[array]
        low, high = np.searchsorted(suffixes, self._low), np.searchsorted(suffixes, self._high)
        count = high - low
        piece = np.repeat(self.matched, count)
        from_ = array[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
        unit_end = np.repeat(ends, ends - starts)
        inside = from_ + self._length[piece] <= unit_end[from_]
        from_, piece = from_[inside], piece[inside]
        single = np.zeros(len(text), dtype=bool)
        single[from_[self._length[piece] == 1]] = True
        unknown = np.flatnonzero(~single)
        return np.concatenate([from_, unknown]), np.concatenate([piece, np.full(len(unknown), len(self.texts))])

    def _relax(self, from_: np.ndarray, piece: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The last piece of the encoding up to each position, -1 for none.

        Units are independent, so edges that end equally far into their unit
        are relaxed together.
        """
        origin = np.repeat(starts, ends - starts)[from_]
        to = from_ + self._length[piece]
        depth = to - origin
        order = np.argsort(depth, kind="stable")
        from_, piece, to, first = from_[order], piece[order], to[order], (from_ == origin)[order]
        chosen = np.full(int(ends[-1]) + 1, -1)
        bounds = np.flatnonzero(np.diff(depth[order], prepend=-1, append=-1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            before = np.where(first[a:b], -2, chosen[from_[a:b] - 1])
            fits = before == -2
            open_ = np.flatnonzero(before >= 0)
            fits[open_] = self._stay_apart(before[open_], piece[a:b][open_])
            chosen[to[a:b][fits] - 1] = piece[a:b][fits]
        return chosen

    def _stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves a border between adjacent pieces a and b.

        Undoes their merges, latest first. At each moment the two parts that
        touch the border would be joined if that merge comes before the next
        one undone; of equal merges the left one comes first.
        """
        apart = np.ones(len(a), dtype=bool)
        left_open, until = np.arange(len(a)), np.full(len(a), _NEVER)
        size = len(self.texts) + 1
        while len(left_open):
            key = a * size + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = (self.pairs[at] == key) & (self.pair_order[at] < until)
            apart[left_open[joined]] = False
            made_a, made_b = self.order[a], self.order[b]
            go_on = ~joined & ((made_a >= 0) | (made_b >= 0))
            a, b, made_a, made_b, left_open = a[go_on], b[go_on], made_a[go_on], made_b[go_on], left_open[go_on]
            undo_a = made_a > made_b
            until = np.where(undo_a, made_a, made_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def _walk_back(self, text: str, chosen: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Follow the chosen pieces from the end of every unit to its start."""
        last = np.zeros(len(text), dtype=bool)  # whether a piece of the encoding ends there
        at, start = ends, starts
        while len(at):
            last[at - 1] = True
            at = at - self._length[chosen[at - 1]]
            open_ = at > start
            at, start = at[open_], start[open_]
        place = np.flatnonzero(last)
        ids, unknown = chosen[place], len(self.texts)
        if (ids == unknown).any():
            raw = [text[i].encode("utf-8", "replace") for i in place[ids == unknown].tolist()]
            times = np.ones(len(ids), dtype=np.int64)
            times[ids == unknown] = [len(r) for r in raw]
            ids, place = np.repeat(ids, times), np.repeat(place, times)
            ids[ids == unknown] = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        packed = ids.astype(np.int32).tobytes()
        bounds = (4 * np.searchsorted(place, np.concatenate([starts[:1], ends]))).tolist()
        return [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _slices(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """Texts in lists of about two million characters, so that only so much is encoded at once."""
    together, size = [], 0
    for text in texts:
        together.append(text)
        size += len(text or "") + 1
        if size >= _CHARS_TOGETHER:
            yield together
            together, size = [], 0
    if together:
        yield together


def _unit_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text before white space, unless some piece crosses such a place."""
    crossed = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
    return re.compile("(?s).+" if crossed else f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read a byte-pair SentencePiece model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    byte_of = {i: int(model.id_to_piece(i)[1:-1], 16) for i in ids if model.is_byte(i)}
    byte_ids = np.zeros(256, dtype=np.int64)
    for i, byte in byte_of.items():
        byte_ids[byte] = i
    texts = ["" if i in special else model.id_to_piece(i) for i in ids]
    matched = [i for i in ids if i not in special and i not in byte_of]
    return _vocabulary(texts, matched, {i: -model.get_score(i) for i in matched}, byte_ids, byte_of)


def _vocabulary(texts: list[str], matched: list[int], cost: dict[int, float], byte_ids: np.ndarray, byte_of: dict[int, int]) -> PieceVocabulary:
    ranks = {i: r for r, i in enumerate(sorted(matched, key=lambda i: (cost[i], i)))}
    of = {texts[i]: i for i in matched}
    size = len(texts) + 1
    order, left, right = np.full(size, -1), np.full(size, -1), np.full(size, -1)
    pairs = {}
    for i in matched:
        text = texts[i]
        for cut in range(1, len(text)):
            a, b = of.get(text[:cut]), of.get(text[cut:])
            if a is not None and b is not None:
                pairs[a * size + b] = ranks[i]
    kept = []
    for i in matched:
        halves = _last_merge(texts[i], of, ranks)
        if len(halves) <= 2:
            kept.append(i)
        if len(halves) == 2:
            order[i], left[i], right[i] = ranks[i], *halves
    keys = np.array(sorted(pairs))
    return PieceVocabulary(
        texts, byte_ids, byte_of, np.array(kept), order, left, right, keys, np.array([pairs[k] for k in keys.tolist()])
    )


def _last_merge(text: str, of: dict[str, int], ranks: dict[int, int]) -> list[int]:
    """Merge the characters of a piece until two parts, or one character, are left."""
    parts = list(text)
    while len(parts) > 2:
        joined = [(ranks[of[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in of]
        if not joined:
            break
        at = min(joined)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return [of.get(p, len(ranks)) for p in parts]


def encoded_column(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Piece ids of a text column."""

    @F.pandas_udf("array<int>")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for together in _slices(texts):
                yield pd.Series(vocabulary.encode(together), dtype=object)

    return encoded(text)


def checked_column(text: Column, vocabulary: PieceVocabulary) -> Column:
    """Struct of a text's piece_ids and whether decoding them restores it."""

    @F.pandas_udf("piece_ids array<int>, restored boolean")
    def checked(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for together in _slices(texts):
                ids = vocabulary.encode(together)
                restored = [vocabulary.decode(i) == (t or "") for i, t in zip(ids, together, strict=True)]
                yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "restored": pd.Series(restored, dtype=bool)})

    return checked(text)


def decoded_column(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """Text of a column of piece ids."""

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else vocabulary.decode(ids) for ids in rows])

    return decoded(ids)


def encoded_documents(docs: DataFrame, vocabulary: PieceVocabulary, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of their texts; empty for NULL and empty texts."""
    return docs.withColumn(name, encoded_column(docs[text], vocabulary))
