"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A batch's distinct words lie in one flat array of symbols.  Each round looks up the
rank of every neighbouring pair, takes the lowest rank of each word and merges that
pair wherever it stands, in all words at once.  Merged symbols are closed up, words
without a pair that can merge leave the array, and the rounds end when none is left.

Merging one pair at a time, leftmost first, gives the reference result.  Places of a
word's best pair are merged together only as long as this can't differ: a merge that
makes a pair at least as good is the last one of its word in that round.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
#: Characters and ids handled at once, and words remembered between batches; they bound a task's memory.
SLICE_CHARS = 1 << 20
SLICE_IDS = 1 << 19
KNOWN_WORDS = 1 << 18
#: Words merged together; few enough for their arrays to stay in the processor's cache.
ROUND_WORDS = 1 << 15
_CHARS = 0x110000
_BLANKS = 0
_NEVER = np.int32(2**31 - 1)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class _Index:
    """Finds whole numbers in a fixed set of them, faster than a binary search.

    A number that finds its slot taken goes on to the next level, which hashes anew.
    """

    BITS = 18

    def __init__(self, keys: np.ndarray):
        self.keys, self.levels = keys, []
        left = np.arange(len(keys))
        while len(left):
            factor = np.uint64(0x9E3779B97F4A7C15 + 2 * len(self.levels) * 0x2545F4914F6CDD1D & (1 << 64) - 1)
            slots = np.full(1 << self.BITS, -1, dtype=np.int32)
            self.levels.append((factor, slots))
            at = self._slot(keys[left], factor)
            slots[at] = left
            left = left[slots[at] != left]

    def _slot(self, keys: np.ndarray, factor: np.uint64) -> np.ndarray:
        return ((keys.view(np.uint64) * factor) >> np.uint64(64 - self.BITS)).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's place in the set, or -1."""
        found = self.levels[0][1][self._slot(keys, self.levels[0][0])]
        other = np.flatnonzero((self.keys[found] != keys) & (found >= 0))
        for factor, slots in self.levels[1:]:
            found[other] = slots[self._slot(keys[other], factor)]
            other = other[(self.keys[found[other]] != keys[other]) & (found[other] >= 0)]
        found[other] = -1
        return found


class Subwords:
    """The pieces of a SentencePiece BPE model with byte fallback, ready for merging."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        kinds = proto.SentencePiece
        odd = {p.type for p in proto.pieces} & {kinds.USER_DEFINED, kinds.UNUSED}
        trainer = proto.trainer_spec
        if trainer.model_type != trainer.BPE or not trainer.byte_fallback or odd:
            raise ValueError("only BPE models with byte fallback and without user-defined or unused pieces are supported")
        self.normalize = SentencePieceProcessor(model_proto=model).normalize
        self.drops_first_blank = proto.normalizer_spec.add_dummy_prefix or proto.normalizer_spec.remove_extra_whitespaces
        self.size = len(proto.pieces)
        self.longest_run = 0

        self.byte_ids = np.zeros(256, dtype=np.int32)
        spelled = []
        scores = {}
        for number, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                self.byte_ids[int(piece.piece[1:-1], 16)] = number
                spelled.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type == kinds.NORMAL:
                scores[piece.piece] = (number, piece.score)
                spelled.append(piece.piece.replace(BLANK, " ").encode())
            else:
                spelled.append(trainer.unk_surface.encode() if piece.type == kinds.UNKNOWN else b"")
        self.blank_first = np.zeros(self.size, dtype=bool)
        self.blank_first[[n for p, (n, _) in scores.items() if p.startswith(BLANK)]] = True
        self.spelled_widths = np.fromiter(map(len, spelled), dtype=np.int64)
        self.spelled_starts = np.cumsum(self.spelled_widths) - self.spelled_widths
        self.spelled = np.frombuffer(b"".join(spelled), dtype=np.uint8)

        # A symbol is a piece's number, or the vocabulary's size plus the code of a character without a piece.
        self.symbols = np.arange(_CHARS, dtype=np.int64) + self.size
        for piece, (number, _) in scores.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = number
        self._forget()
        self._class_characters(scores, self._index_pairs(scores))

    def _index_pairs(self, scores: dict[str, tuple[int, float]]) -> set[str]:
        """Index all pairs that merge; returns the pairs of characters that stand side by side in a piece."""

        def symbol(part: str) -> int | None:
            if part in scores:
                return scores[part][0]
            return int(self.symbols[ord(part)]) if len(part) == 1 else None

        pairs, bonds = [], set()
        for piece, (number, score) in scores.items():
            for cut in range(1, len(piece)):
                bonds.add(piece[cut - 1 : cut + 1])
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is not None and right is not None:
                    pairs.append((self._key(left, right), -score, number))
        keys, costs, merged = (np.array(x) for x in zip(*sorted(pairs), strict=True))
        # The last entry answers for pairs that never merge.
        self.pairs, self.merged = _Index(keys.astype(np.int64)), np.append(merged, 0).astype(np.int64)
        self.ranks = np.append(np.unique(costs, return_inverse=True)[1], _NEVER).astype(np.int32)
        self.bonds = _Index(np.array(sorted(ord(a) * _CHARS + ord(b) for a, b in bonds), dtype=np.int64))
        return bonds

    def _key(self, left, right):
        return left * (self.size + _CHARS) + right

    def _class_characters(self, scores: dict[str, tuple[int, float]], bonds: set[str]) -> None:
        """Classes of characters such that no piece spans the end of a word as ``_word_starts`` cuts it."""
        self.classes = np.full(_CHARS, 2, dtype=np.uint8)
        if any(BLANK in p.lstrip(BLANK) for p in scores):
            return
        # Letters, in most vocabularies: all characters linked to the commonest one by standing side by side.
        linked, beside = set(), defaultdict(set)
        for a, b in bonds:
            if a != BLANK:
                beside[a].add(b)
                beside[b].add(a)
        reached = {max(sorted(beside), key=lambda c: len(beside[c]), default="e")}
        while reached:
            linked |= reached
            reached = set().union(*(beside[c] for c in reached)) - linked
        self.classes[[ord(c) for c in linked]] = 1
        self.classes[ord(BLANK)] = _BLANKS
        # Where runs of blanks merge after everything else, and so from the left, a long run falls into longest runs.
        runs = {len(p): s for p, (_, s) in scores.items() if len(p) > 1 and not p.strip(BLANK)}
        others = [s for p, (_, s) in scores.items() if p.strip(BLANK)]
        last = runs and len(set(runs.values())) == 1 and runs[max(runs)] < min(others, default=0)
        mixed = any(p.startswith(BLANK * 2) and p.strip(BLANK) for p in scores)
        if last and not mixed:
            run = np.full(max(runs), ord(BLANK), dtype=np.uint32)
            if self.merge_words(run, np.array([len(run)]))[1][0] == 1:
                self.longest_run = len(run)

    def _word_starts(self, chars: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Where words start: blanks and the letters, or the other characters, after them are one word."""
        classes = self.classes[chars]
        changes = np.zeros(len(chars), dtype=bool)
        changes[1:] = classes[1:] != classes[:-1]
        changes[text_starts] = True
        starts = changes.copy()
        starts[1:] &= classes[:-1] != _BLANKS
        starts[text_starts] = True
        if self.longest_run:
            edges = np.append(np.flatnonzero(changes), len(chars))
            long = (np.diff(edges) > 2 * self.longest_run) & (classes[edges[:-1]] == _BLANKS)
            for a, b in zip(edges[:-1][long], edges[1:][long], strict=True):
                starts[a : b - self.longest_run : self.longest_run] = True
        return np.flatnonzero(starts)

    def _forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.counts = np.empty(0, dtype=np.int32), np.empty(0, dtype=np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's rank and the piece it merges into."""
        at = self.pairs.find(self._key(left, right))
        return self.ranks[at], self.merged[at]

    def merge_words(self, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, given as character codes, one after another, and how many each word has."""
        chars = chars.astype(np.int64)
        symbols, places = self.symbols[chars], np.arange(len(chars))
        # A word falls into parts between characters that stand side by side in no piece.
        first = np.ones(len(chars), dtype=bool)
        first[1:] = self.bonds.find(chars[:-1] * _CHARS + chars[1:]) < 0
        first[np.cumsum(lengths)[:-1]] = True
        ranks = np.full(len(chars), _NEVER)
        merged = np.zeros(len(chars), dtype=np.int64)
        stale = np.ones(len(chars), dtype=bool)
        done = []
        while len(symbols):
            look = np.flatnonzero(stale[:-1] & ~first[1:])
            ranks[stale] = _NEVER
            ranks[look], merged[look] = self._rank(symbols[look], symbols[look + 1])
            part = np.cumsum(first) - 1
            best = np.minimum.reduceat(ranks, np.flatnonzero(first))[part]
            stays = best != _NEVER
            if not stays.all():
                done.append((places[~stays], symbols[~stays]))
                symbols, places, first, ranks, merged, part, best = (
                    x[stays] for x in (symbols, places, first, ranks, merged, part, best)
                )
            if not len(symbols):
                break
            at = self._merges(symbols, first, ranks, merged, part, best)
            symbols[at] = merged[at]
            stale = np.zeros(len(symbols), dtype=bool)
            stale[at] = True
            stays = np.ones(len(symbols), dtype=bool)
            stays[at + 1] = False
            symbols, places, first, ranks, merged, stale = (x[stays] for x in (symbols, places, first, ranks, merged, stale))
            stale[:-1] |= stale[1:]
        return self._in_order(done, lengths)

    def _merges(self, symbols, first, ranks, merged, part, best) -> np.ndarray:
        """Where to merge in this round: the places of each part's best pair that go together."""
        here = np.arange(len(symbols))
        best_pair = ranks == best
        opens = best_pair.copy()
        opens[1:] &= ~best_pair[:-1]
        # Of overlapping places every other one merges, from the left.
        at = np.flatnonzero(best_pair & ((here - np.maximum.accumulate(np.where(opens, here, 0))) % 2 == 0))
        after, gone = symbols.copy(), np.zeros(len(symbols), dtype=bool)
        after[at], gone[at + 1] = merged[at], True
        left = np.maximum(at - 1 - gone[at - 1], 0)
        right = np.minimum(at + 2, len(symbols) - 1)
        new_left = np.where(first[at], _NEVER, self._rank(after[left], after[at])[0])
        new_right = np.where((at + 2 > right) | first[right], _NEVER, self._rank(after[at], symbols[right])[0])
        as_good = np.minimum(new_left, new_right) <= best[at]
        before = np.cumsum(as_good) - as_good
        return at[before == before[np.searchsorted(part[at], part[at])]]

    def _in_order(self, done: list, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not done:
            return np.empty(0, dtype=np.int32), np.zeros(len(lengths), dtype=np.int64)
        places, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(places, kind="stable")
        places, symbols = places[order], symbols[order]
        # Characters without a piece are spelled out in bytes.
        chars, which = np.unique(np.maximum(symbols - self.size, -1), return_inverse=True)
        spelled = [self.byte_ids[list(chr(c).encode())] if c >= 0 else np.zeros(1, dtype=np.int32) for c in chars]
        widths = np.array([len(s) for s in spelled])
        ids = np.concatenate(spelled)[spread((np.cumsum(widths) - widths)[which], widths[which])]
        has_piece = np.repeat(symbols < self.size, widths[which])
        ids[has_piece] = symbols[symbols < self.size]
        word = np.searchsorted(np.cumsum(lengths), places, side="right")
        return ids, np.bincount(word, weights=widths[which], minlength=len(lengths)).astype(np.int64)

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        import pyarrow as pa

        plain = [self.normalize(t) if t else "" for t in texts]
        sizes = np.fromiter(map(len, plain), dtype=np.int64, count=len(plain))
        data = "".join(plain).encode("utf-32-le")
        if not data:
            return np.empty(0, dtype=np.int32), np.zeros(len(plain), dtype=np.int64)
        text_starts = np.cumsum(sizes) - sizes
        starts = self._word_starts(np.frombuffer(data, dtype=np.uint32), text_starts[sizes > 0])
        edges = pa.array(np.append(starts, len(data) // 4) * 4, pa.int64()).buffers()[1]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, edges, pa.py_buffer(data)]).dictionary_encode()
        codes = self._number(words.dictionary.to_pylist())[words.indices.to_numpy()]
        counts = self.counts[codes]
        ids = self.ids[spread((np.cumsum(self.counts) - self.counts)[codes], counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, text_starts + sizes)]
        return ids, np.diff(ends, prepend=0)

    def _number(self, words: list[bytes]) -> np.ndarray:
        """Each word's place in ``counts``; words not seen before are merged first."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        fresh = [w for w in words if w not in self.numbers]
        if fresh:
            self.numbers.update(zip(fresh, range(len(self.numbers), len(self.numbers) + len(fresh)), strict=True))
            parts = [(self.ids, self.counts)]
            for at in range(0, len(fresh), ROUND_WORDS):
                words_now = fresh[at : at + ROUND_WORDS]
                lengths = np.fromiter(map(len, words_now), dtype=np.int64, count=len(words_now)) // 4
                parts.append(self.merge_words(np.frombuffer(b"".join(words_now), dtype=np.uint32), lengths))
            self.ids, self.counts = (np.concatenate(x) for x in zip(*parts, strict=True))
        return np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """The texts, in UTF-8, of lists of ids that lie one after another and have ``counts`` ids each."""
        widths = self.spelled_widths[ids]
        raw = self.spelled[spread(self.spelled_starts[ids], widths)]
        if self.drops_first_blank and len(ids):
            # A text's first blank is the encoder's own.  Ids without a spelling may stand before it.
            seen = np.append(np.flatnonzero(widths), len(ids))
            first = seen[np.searchsorted(seen, np.cumsum(counts) - counts)]
            first = first[first < np.cumsum(counts)]
            dropped = first[self.blank_first[ids[first]]]
            raw = np.delete(raw, (np.cumsum(widths) - widths)[dropped])
            widths[dropped] -= 1
        edges = np.concatenate([[0], np.cumsum(widths)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        data = raw.tobytes()
        return [_valid(data[a:b]) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _valid(text: bytes) -> bytes:
    """``text`` with U+FFFD for each byte that belongs to no UTF-8 character."""
    try:
        text.decode()
        return text
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "\ufffd", text.decode(errors="surrogateescape")).encode()


@lru_cache(maxsize=2)
def subwords(model: bytes) -> Subwords:
    """The model's tables, built once in each process."""
    return Subwords(model)


def _slices(texts, limit: int):
    """Lists of texts with about ``limit`` characters each; a longer text stands alone."""
    part, chars = [], 0
    for text in texts:
        text = text.as_py()
        if part and chars + len(text or "") > limit:
            yield part
            part, chars = [], 0
        part.append(text)
        chars += len(text or "")
    if part:
        yield part


def _id_lists(ids: list[np.ndarray], counts: list[np.ndarray]):
    import pyarrow as pa

    ends = np.concatenate([[0], np.cumsum(np.concatenate([np.empty(0, np.int64), *counts]))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))


def encode(model: bytes, text: Column) -> Column:
    """Each text's ids as ``array<int>``, without begin or end ids.  Null and empty texts have none."""
    import pyarrow as pa

    def of(texts: pa.Array) -> pa.Array:
        parts = [subwords(model).encode(part) for part in _slices(texts, SLICE_CHARS)]
        return _id_lists([ids for ids, _ in parts], [counts for _, counts in parts])

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "array<int>")(text)


def round_trip(model: bytes, text: Column) -> Column:
    """Each text's ``ids``, and the ``text`` that they decode to, in one pass.

    The column counts as nondeterministic, so that Spark computes it once where several others use it.
    """
    import pyarrow as pa

    def of(texts: pa.Array) -> pa.Array:
        all_ids, all_counts, decoded = [], [], [pa.array([], pa.string())]
        for part in _slices(texts, SLICE_CHARS):
            ids, counts = subwords(model).encode(part)
            all_ids.append(ids)
            all_counts.append(counts)
            decoded.append(pa.array(subwords(model).decode(ids, counts), pa.binary()).cast(pa.string()))
        return pa.StructArray.from_arrays([_id_lists(all_ids, all_counts), pa.concat_arrays(decoded)], ["ids", "text"])

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "struct<ids:array<int>,text:string>").asNondeterministic()(text)


def decode(model: bytes, ids: Column) -> Column:
    """The text of each array of ids.  A null array gives an empty text."""
    import pyarrow as pa

    def of(arrays: pa.Array) -> pa.Array:
        counts = arrays.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        flat, ends = arrays.flatten().to_numpy(zero_copy_only=False), np.cumsum(counts)
        # Whole arrays with about SLICE_IDS ids together; a longer one stands alone.
        cuts = np.flatnonzero(np.diff(ends // SLICE_IDS, prepend=0, append=-1))
        texts: list[bytes] = []
        for a, b in zip([0, *cuts[:-1]], cuts, strict=True):
            texts += subwords(model).decode(flat[ends[a] - counts[a] : ends[b - 1]] if b > a else flat[:0], counts[a:b])
        return pa.array(texts, pa.binary()).cast(pa.string())

    of.__annotations__ = {"arrays": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "string")(ids)
