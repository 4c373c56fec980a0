"""Passages that documents share, also with small changes, by chained k-mer seeds.

Documents are seeded with the smallest word k-mer hashes of a sliding window, so
any equal stretch of ``K + WINDOW - 1`` words gives both sides the same seed.
Occurrences of a seed are put in one fixed random order of documents and joined
with the next few in that order: a passage that n documents share costs a few
times n pairs, not n squared, and as the order is the same for every seed, the
seeds of one passage join the same documents.  Matches of two documents are
chained in order with costs for gaps, the best predecessor coming from a Fenwick
tree, and each chain is aligned word by word.  Exact runs that this leaves out,
since the next few documents share too little of them, are then found by
comparing whole runs where texts share a shorter stretch.

Where a seed still lies in no passage, the words around it are compared with those
around the same seed in all other documents.  Most pairs have too few pairs of
words in common for a passage; a matrix product tells which, and only the others
are aligned.

Exact copies are one text.  Ordering is a range sort on (seed, document), so a
seed that a third of all documents hold is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, plain_bytes
from ledgerlake.session import new_run_dir

K = 5
WINDOW = 7
#: How many documents further on in a seed's order each occurrence is joined with.
PARTNERS = 2
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
#: A chain gains this much for each matched seed, and loses GAP for each word it skips.
GAIN = 10.0
GAP = 0.5
#: Words fetched on both sides of a chain, where no seed need fall.
MARGIN = MIN_WORDS
#: A chain is cut where either text has more words than this between two seeds, so that aligning takes bounded memory.
LONG_GAP = 1_000
#: Words that may be skipped in either text where a passage goes on behind a change, least first.
SKIPS = sorted(((i, j) for i in range(4) for j in range(4) if i or j), key=lambda s: (max(s), abs(s[0] - s[1])))

#: Places of one seed that a task compares with as many others.
BLOCK_PLACES = 1 << 14
#: Bits that stand for the pairs of words around a place, and places compared at once.
PAIR_BITS = 2048
PLACES_AT_ONCE = 512

_STEPS = np.array([pow(0x9E3779B97F4A7C15, j + 1, 1 << 64) for j in range(K)], dtype=np.uint64)


#: Bytes hashed at once; a longer text is cut between words.
BLOCK_BYTES = 1 << 20
_BASE = 0x2545F4914F6CDD1D
#: Words or runs handed back to Spark at once.
BATCH_WORDS = 1 << 20


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0, 1, 2... modulo 2**64."""
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _block_codes(plain: bytes) -> np.ndarray:
    # A running sum of bytes times powers gives each word's polynomial hash as a difference.
    size = 1 << max(12, len(plain).bit_length())
    letters = np.frombuffer(plain, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], letters != 32, [False])).astype(np.int8)))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum(letters * _powers(_BASE, size)[: len(letters)], out=sums[1:])
    starts, stops = edges[::2], edges[1::2]
    codes = (sums[stops] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]
    codes ^= codes >> np.uint64(32)
    codes *= np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(29))


def word_codes(text: bytes | None) -> np.ndarray:
    """A 64-bit code for each word of a text, in order."""
    plain = plain_bytes(text or b"")
    parts, at = [np.empty(0, dtype=np.uint64)], 0
    while at < len(plain):
        end = len(plain) if len(plain) - at <= BLOCK_BYTES else plain.rfind(b" ", at + 1, at + BLOCK_BYTES)
        if end < 0:  # one word longer than a block
            end = plain.find(b" ", at + 1)
            end = len(plain) if end < 0 else end
        parts.append(_block_codes(plain[at:end]))
        at = end
    return np.concatenate(parts)


def gram_codes(codes: np.ndarray) -> np.ndarray:
    """A code for each word k-mer."""
    n = max(len(codes) - K + 1, 0)
    mixed = np.zeros(n, dtype=np.uint64)
    for j, step in enumerate(_STEPS):
        mixed += codes[j : j + n] * step
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def lowest(values: np.ndarray, *widths: int) -> Iterator[np.ndarray]:
    """For each of the rising ``widths``, the places of the smallest value of every stretch that wide.

    Values are compared by their upper half, and of equals the first counts.
    """
    smallest, span = values >> np.uint64(32) << np.uint64(32) | np.arange(len(values), dtype=np.uint64), 1
    for width in widths:
        while span < min(width, len(values)):
            step = min(span, width - span, len(values) - span)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            span += step
        places = (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(places), dtype=bool)
        new[1:] = places[1:] > places[:-1]
        yield places[new]


def stretch_codes(codes: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """A code for the ``size`` words from each start."""
    table = 1 << max(12, len(codes).bit_length())
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, table)[: len(codes)], out=sums[1:])
    mixed = (sums[starts + size] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), table)[starts]
    return (mixed ^ (mixed >> np.uint64(31))).view(np.int64)


def anchor_sizes(min_words: int) -> tuple[int, int]:
    """How far into a run of ``min_words`` words its first anchor may lie, and how many words follow from there."""
    reach = max(1, min(min_words // 2, min_words - K + 1))
    return reach, min_words - reach + 1


def by_hash(codes: np.ndarray, hashes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each hash once, how many places it has, and those places.

    Where less than ``MIN_WORDS`` words are said over and over, only the first place counts.
    """
    order = np.lexsort((places, hashes))
    hashes, places = hashes[order], places[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    gaps = np.diff(places)
    again = np.flatnonzero(~new[1:] & (gaps < MIN_WORDS) & (places[1:] + gaps <= len(codes)))
    again = again[stretch_codes(codes, places[again], gaps[again]) == stretch_codes(codes, places[again + 1], gaps[again])]
    kept = np.ones(len(hashes), dtype=bool)
    kept[again + 1] = False
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(kept.astype(np.int64), starts) if len(starts) else starts
    return hashes[new], counts, places[kept]


def sketch(codes: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Hashes of a text's seeds, how many places each has, and the places; then codes and places of its anchors.

    An anchor is a stretch of words chosen by its words alone, and every run of
    ``min_words`` words holds one.
    """
    reach, size = anchor_sizes(min_words)
    grams = gram_codes(codes)
    chosen = dict(zip(sorted({WINDOW, reach}), lowest(grams, *sorted({WINDOW, reach})), strict=True))
    seeds = by_hash(codes, grams[chosen[WINDOW]].view(np.int64), chosen[WINDOW])
    places = chosen[reach][chosen[reach] + size <= len(codes)] if len(codes) >= min_words else np.empty(0, np.int64)
    return *seeds, stretch_codes(codes, places, size), places


def _sketches(batches, min_words):
    import pyarrow as pa

    def lists(sizes, values):
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), values)

    for batch in batches:
        if not batch.num_rows:
            continue
        codes = [word_codes(text) for text in batch.column("text").cast(pa.binary()).to_pylist()]
        seeds, counts, places, anchors, anchor_places = zip(*[sketch(c, min_words) for c in codes], strict=True)
        n_seeds, n_anchors = [len(x) for x in seeds], [len(x) for x in anchors]
        columns = {
            "id": batch.column("id"),
            "key": batch.column("key"),
            "row": batch.column("row"),
            "n_words": pa.array([len(c) for c in codes], pa.int64()),
            "seeds": lists(n_seeds, pa.array(np.concatenate(seeds))),
            "places": lists(n_seeds, lists(np.concatenate(counts), pa.array(np.concatenate(places)))),
            "anchors": lists(n_anchors, pa.array(np.concatenate(anchors))),
            "anchor_places": lists(n_anchors, pa.array(np.concatenate(anchor_places))),
        }
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _join_next(batches):
    """Joins rows sorted by (seed, order) with the next few of the same seed.

    The first and last rows of a partition come back alone as well: their seed
    may go on in the partition before or after.
    """
    import pyarrow as pa

    names = ["seed", "key", "places", "other", "other_places"]

    def alone(rows):
        empty = [pa.nulls(rows.num_rows, rows.column(name).type) for name in ("key", "places")]
        return pa.RecordBatch.from_arrays([*(rows.column(name) for name in names[:3]), *empty], names)

    before, first = None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        both = [batch] if before is None else [before, batch]
        rows = pa.Table.from_batches(both).combine_chunks().to_batches()[0]
        new = rows.num_rows - batch.num_rows
        if first:
            yield alone(rows.slice(0, PARTNERS))
            first = False
        seeds = rows.column("seed").to_numpy()
        for step in range(1, PARTNERS + 1):
            start = max(new - step, 0)
            here = start + np.flatnonzero(seeds[start : max(len(seeds) - step, start)] == seeds[start + step :])
            one, other = rows.take(pa.array(here)), rows.take(pa.array(here + step))
            columns = [*(one.column(name) for name in names[:3]), other.column("key"), other.column("places")]
            yield pa.RecordBatch.from_arrays(columns, names)
        before = rows.slice(max(rows.num_rows - PARTNERS, 0))
    if before is not None:
        yield alone(before)


def chain(a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Chains of two or more matches that rise in both texts, best first, as match numbers.

    ``a`` is sorted.  A match joins the chain before it that leaves most after
    the gap's cost, or begins a new one.
    """
    n = len(a)
    if n < 2:
        return []
    shift = b - a
    if (shift == shift[0]).all() and (np.diff(a) * GAP < GAIN).all():
        return [np.arange(n)]
    # A gap costs GAP / 2 for each word skipped in either text, so it splits into a part for each end.
    place = (a + b) * (GAP / 2)
    ranks = np.unique(b, return_inverse=True)[1] + 1
    tree_value, tree_match = np.full(n + 2, -np.inf), np.full(n + 2, -1)
    score, previous, waiting = np.zeros(n), np.full(n, -1), 0
    for i in range(n):
        while a[waiting] < a[i]:  # only matches that lie before in both texts
            at, value = ranks[waiting], score[waiting] + place[waiting]
            while at <= n:
                if value > tree_value[at]:
                    tree_value[at], tree_match[at] = value, waiting
                at += at & -at
            waiting += 1
        best, match, at = -np.inf, -1, ranks[i] - 1
        while at > 0:
            if tree_value[at] > best:
                best, match = tree_value[at], tree_match[at]
            at -= at & -at
        gained = best - place[i]
        score[i] = GAIN + max(gained, 0)
        previous[i] = match if gained > 0 else -1
    used, chains = np.zeros(n, dtype=bool), []
    for end in np.argsort(-score, kind="stable"):
        run, i = [], end
        while i >= 0 and not used[i]:
            used[i] = True
            run.append(i)
            i = previous[i]
        if len(run) > 1:
            chains.append(np.array(run[::-1]))
    return chains


def _chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for a_id, b_id, a, b in zip(batch["key"], batch["other"], batch["places"], batch["other_places"], strict=True):
            order = np.lexsort((b, a))
            a, b = a[order], b[order]
            out += [(a_id, b_id, a[c].tolist(), b[c].tolist()) for c in chain(a, b)]
        yield pd.DataFrame(out, columns=["a", "b", "a_places", "b_places"])


def _common_words(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which words of ``x`` a longest common subsequence with ``y`` keeps."""
    kept = np.zeros(len(x), dtype=bool)
    if len(x) == len(y) and (x == y).mean() >= 0.5:
        return x == y
    table = np.zeros((len(x) + 1, len(y) + 1), dtype=np.int32)
    for i in range(len(x) - 1, -1, -1):
        diagonal = np.maximum(table[i + 1, :-1], np.where(x[i] == y, table[i + 1, 1:] + 1, 0))
        table[i, :-1] = np.maximum.accumulate(diagonal[::-1])[::-1]
    i = j = 0
    while i < len(x) and j < len(y):
        if x[i] == y[j]:
            kept[i] = True
            i, j = i + 1, j + 1
        elif table[i + 1, j] >= table[i, j + 1]:
            i += 1
        else:
            j += 1
    return kept


def _further(x: np.ndarray, y: np.ndarray, equal: int, length: int) -> tuple[int, int, int]:
    """How many words of ``x`` a passage takes in further on, and then its equal words and its length.

    Behind a change it goes on where two words are equal again, as long as the
    whole stays similar enough.
    """
    x, y = x[:MARGIN].tolist(), y[:MARGIN].tolist()
    taken = i = j = changed = 0
    while True:
        run = 0
        while i + run < len(x) and j + run < len(y) and x[i + run] == y[j + run]:
            run += 1
        if changed and equal + run < MIN_SIMILARITY * (length + changed + run):
            break
        i, j, equal, length = i + run, j + run, equal + run, length + changed + run
        taken = i
        skip = next((s for s in SKIPS if len(two := x[i + s[0] : i + s[0] + 2]) == 2 and two == y[j + s[1] : j + s[1] + 2]), None)
        if skip is None:
            break
        i, j, changed = i + skip[0], j + skip[1], max(skip)
    return taken, equal, length


def align(x: np.ndarray, y: np.ndarray, x_places: np.ndarray, y_places: np.ndarray) -> tuple[int, int, float]:
    """Where a chain's passage begins and ends in ``x``, and the share of equal words in it.

    Seeds are equal by themselves; between them a common subsequence is found,
    and at both ends the passage goes on across changed words.
    """
    start, other = int(x_places[0]), int(y_places[0])
    equal, at_x, at_y = 0, start, other
    skipped = 0
    for p, q in zip(x_places, y_places, strict=True):
        if p > at_x or q > at_y:
            gap_x, gap_y = x[at_x : max(p, at_x)], y[at_y : max(q, at_y)]
            equal += int(_common_words(gap_x, gap_y).sum()) if len(gap_x) and len(gap_y) else 0
            skipped += max(0, len(gap_y) - len(gap_x))
        fresh = p + K - max(p, at_x)
        equal += max(0, fresh)
        at_x, at_y = max(at_x, p + K), max(at_y, q + K)
    length = at_x - start + skipped
    after, equal, length = _further(x[at_x:], y[at_y:], equal, length)
    before, equal, length = _further(x[:start][::-1], y[:other][::-1], equal, length)
    return start - before, int(at_x + after), equal / max(1, length)


def passages(x: np.ndarray, y: np.ndarray, x_places: np.ndarray, y_places: np.ndarray) -> list[tuple[int, int]]:
    """The parts of a chain, as places in ``x``, that are similar enough.

    A chain is cut at gaps beyond ``LONG_GAP``.  A part that isn't similar enough
    is cut at its widest gap, and both sides are tried.
    """
    long = np.flatnonzero(np.maximum(np.diff(x_places), np.diff(y_places)) > LONG_GAP) + 1
    found, waiting = [], list(zip(np.split(x_places, long), np.split(y_places, long), strict=True))
    while waiting:
        p, q = waiting.pop()
        start, stop, similarity = align(x, y, p, q)
        if similarity >= MIN_SIMILARITY:
            found.append((start, stop))
        elif len(p) > 1:
            cut = int((np.diff(p) + np.abs(np.diff(q - p))).argmax()) + 1
            waiting += [(p[:cut], q[:cut]), (p[cut:], q[cut:])]
    return found


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["chain", "side", "start", "words"]
    for batch in batches:
        rows, size = [], 0
        for text, parts in zip(batch["text"], batch["parts"], strict=True):
            words = word_codes(text.encode()).view(np.int64).astype(np.int32)
            rows += [(s["chain"], s["side"], s["start"], words[s["start"] : s["stop"]]) for s in parts]
            size += sum(s["stop"] - s["start"] for s in parts)
            if size > BATCH_WORDS:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            x, y = (np.asarray(s["words"]) for s in row.sides)
            x_start, y_start = (s["start"] for s in row.sides)
            p, q = np.asarray(row.a_places) - x_start, np.asarray(row.b_places) - y_start
            out += [(row.a, row.b, x_start + s, x_start + e) for s, e in passages(x, y, p, q)]
            out += [(row.b, row.a, y_start + s, y_start + e) for s, e in passages(y, x, q, p)]
        yield pd.DataFrame(out, columns=["key", "other", "start", "stop"])


def _runs(batches: Iterator[pd.DataFrame], min_words: int) -> Iterator[pd.DataFrame]:
    """Every run of ``min_words`` words that holds one of a text's given anchors; overlapping equal runs are one."""
    reach, _ = anchor_sizes(min_words)
    for batch in batches:
        parts, size = [], 0
        for key, text, places in zip(batch["key"], batch["text"], batch["places"], strict=True):
            codes = word_codes(text.encode())
            starts = np.unique(np.asarray(places)[:, None] - np.arange(reach))
            starts = starts[(starts >= 0) & (starts + min_words <= len(codes))]
            run = stretch_codes(codes, starts, min_words)
            order = np.lexsort((starts, run))
            run, starts = run[order], starts[order]
            new = np.ones(len(run), dtype=bool)
            new[1:] = (run[1:] != run[:-1]) | (np.diff(starts) > min_words)
            parts.append((run[new], np.full(new.sum(), key), starts[new], starts[np.roll(new, -1)] + min_words))
            size += len(parts[-1][0])
            if size > BATCH_WORDS:
                yield _frame(parts)
                parts, size = [], 0
        if parts:
            yield _frame(parts)


def _frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("run", "key", "start", "stop"), map(np.concatenate, zip(*parts, strict=True)), strict=True)))


def _with_covered(parts: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """``parts`` and whether a long enough stretch of ``found`` takes in their words from ``start`` to ``needed``."""
    long = found.filter(F.col("stop") - F.col("start") >= min_words).select("key", "start", "stop")
    before = Window.partitionBy("key").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max("stop").over(before) >= F.col("needed"), F.lit(False))
    both = parts.withColumn("part", F.lit(True)).unionByName(long, allowMissingColumns=True)
    return both.withColumn("covered", covered).filter("part").drop("part", "stop")


def _missed_runs(sketched: DataFrame, keyed: DataFrame, found: DataFrame, min_words: int, folder: str) -> DataFrame:
    """Runs of ``min_words`` equal words in two texts or more, unless stretches in ``found`` cover them in every text.

    An anchor leads back to all texts that have it if in one of them a run
    around it may reach out of the stretches found; there, runs are compared whole.
    """
    reach, _ = anchor_sizes(min_words)
    placed = sketched.select("key", "n_words", F.explode(F.arrays_zip("anchors", "anchor_places")).alias("a")).select(
        "key", "n_words", F.col("a.anchors").alias("anchor"), F.col("a.anchor_places").alias("place")
    )
    # Joined from a table, so that Spark can split an anchor that very many texts have.
    shared = placed.groupBy("anchor").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    shared = _written(shared.select("anchor"), folder, "shared")
    # The runs that hold an anchor begin at ``start`` or later and end at ``needed`` or before.
    start = F.greatest(F.col("place") - (reach - 1), F.lit(0)).alias("start")
    needed = F.least(F.col("place") + min_words, "n_words").alias("needed")
    anchored = placed.join(shared, "anchor", "left_semi").select("key", "anchor", "place", start, needed)
    anchored = _written(anchored, folder, "anchored")
    bare = _with_covered(anchored.select("key", "anchor", "start", "needed"), found, min_words).filter("NOT covered")
    bare = _written(bare.select("anchor").distinct(), folder, "bare")
    wanted = anchored.join(bare, "anchor", "left_semi").groupBy("key").agg(F.collect_set("place").alias("places"))
    runs = keyed.join(_written(wanted, folder, "anchors"), "key").select("key", "text", "places")
    runs = _written(
        runs.mapInPandas(partial(_runs, min_words=min_words), "run bigint, key bigint, start bigint, stop bigint"), folder, "runs"
    )
    several = runs.groupBy("run").agg(F.min("key").alias("low"), F.max("key").alias("high")).filter("low < high")
    several = _written(several, folder, "repeats")
    other = F.when(F.col("key") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    return runs.join(several, "run").select("key", other.alias("other"), "start", "stop")


def _surroundings(batches: Iterator[pd.DataFrame], reach: int) -> Iterator[pd.DataFrame]:
    """The words up to ``reach`` before and after each place of a seed."""
    columns = ["seed", "key", "place", "bare", "start", "words"]
    for batch in batches:
        rows, size = [], 0
        for key, text, places in zip(batch["key"], batch["text"], batch["places"], strict=True):
            words = word_codes(text.encode()).view(np.int64).astype(np.int32)
            for s in places:
                start = max(s["place"] - reach, 0)
                rows.append((s["seed"], key, s["place"], s["bare"], start, words[start : s["place"] + K + reach]))
                size += len(rows[-1][-1])
                if size > BATCH_WORDS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)


def word_pairs(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For each text a row with ones for its pairs of neighbouring words, how many share a one with others, and all pairs."""
    sizes = np.array([len(t) for t in texts])
    flat = np.concatenate(texts).astype(np.uint64)
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = row[1:] == row[:-1]
    mixed, row = (flat[:-1] * _STEPS[0] + flat[1:] * _STEPS[1])[inside], row[1:][inside]
    # A pair's second, third... time in a text counts as another pair.
    order = np.lexsort((mixed, row))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (mixed[order][1:] != mixed[order][:-1]) | (row[order][1:] != row[order][:-1])
    number = np.arange(len(order))
    mixed[order] += (number - np.maximum.accumulate(np.where(new, number, 0))).astype(np.uint64) * _STEPS[2]
    bits = np.zeros((len(texts), PAIR_BITS), dtype=np.float32)
    bits[row, (mixed ^ (mixed >> np.uint64(31))) % np.uint64(PAIR_BITS)] = 1
    return bits, np.maximum(sizes - 1, 0) - bits.sum(axis=1), np.split(mixed, np.cumsum(sizes - 1)[:-1])


def similar_places(texts: list[np.ndarray], bare: np.ndarray, min_words: int) -> Iterator[tuple[int, int]]:
    """Pairs of ``texts``, one of them ``bare``, with enough pairs of words in common for a passage.

    A passage of ``min_words`` words with c changed ones has at most c + 1 equal
    runs, and so all but 2c + 1 of its words begin an equal pair.
    """
    changed = int(min_words * (1 - MIN_SIMILARITY) + 1e-9)
    needed = min_words - 2 * changed - 1
    bits, hidden, pairs = word_pairs(texts)
    tried, sets = np.flatnonzero(bare), [None] * len(texts)
    for at in range(0, len(tried), PLACES_AT_ONCE):
        some = tried[at : at + PLACES_AT_ONCE]
        common = bits[some] @ bits.T + np.minimum(hidden[some][:, None], hidden)
        likely = common >= needed
        likely &= (some[:, None] < np.arange(len(texts))) | ~bare
        for i, j in zip(*(x.tolist() for x in np.nonzero(likely)), strict=True):
            i = int(some[i])
            for n in (i, j):
                if sets[n] is None:
                    sets[n] = set(pairs[n].tolist())
            if len(sets[i] & sets[j]) >= needed:
                yield i, j


def _compared(rows: pd.DataFrame, min_words: int) -> pd.DataFrame:
    """Passages around places of the same seeds.  A place that one was found for needs no more of them."""
    out = []
    for _, same in rows.drop_duplicates(["seed", "key", "place"]).groupby("seed"):
        keys, places, starts, blocks = (same[c].to_numpy() for c in ("key", "place", "start", "block"))
        one_block = same["low"].iloc[0] == same["high"].iloc[0]
        texts, bare = [np.asarray(w) for w in same["words"]], same["bare"].to_numpy(dtype=bool)
        still, grams = bare.copy(), [gram_codes(t.astype(np.uint64)) for t in texts]
        for i, j in similar_places(texts, bare, min_words):
            if keys[i] == keys[j] or not (still[i] or still[j]) or not (one_block or blocks[i] != blocks[j]):
                continue
            _, p, q = np.intersect1d(grams[i], grams[j], return_indices=True)
            order = np.argsort(p)
            p, q = p[order], q[order]
            for c in chain(p, q) or [np.arange(1)]:
                for a, b, x, y in ((i, j, p[c], q[c]), (j, i, q[c], p[c])):
                    for start, stop in passages(texts[a], texts[b], x, y):
                        start, stop = starts[a] + start, starts[a] + stop
                        out.append((keys[a], keys[b], start, stop))
                        if stop - start >= min_words and start <= places[a] and stop >= places[a] + K:
                            still[a] = False
    return pd.DataFrame(out, columns=["key", "other", "start", "stop"])


def _around_common_seeds(joined: DataFrame, keyed: DataFrame, classes: DataFrame, found: DataFrame, min_words: int, folder: str) -> DataFrame:
    """Passages around seeds that more texts have than were joined, where ``found`` has none."""
    common = joined.groupBy("seed").count().filter(F.col("count") > PARTNERS * (PARTNERS + 1) // 2).select("seed")
    held = joined.join(common, "seed")
    held = held.select("seed", "key", "places").union(held.select("seed", "other", "other_places")).distinct()
    held = held.select("seed", "key", F.explode("places").alias("place"))
    held = held.withColumn("start", F.col("place")).withColumn("needed", F.col("place") + K)
    held = _written(_with_covered(held, found, min_words).select("seed", "key", "place", (~F.col("covered")).alias("bare")), folder, "held")
    sizes = held.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.max("bare").alias("any")).filter("any").select("seed", "n")
    sizes = _written(sizes, folder, "bare-seeds")

    wanted = held.join(sizes, "seed", "left_semi").groupBy("key").agg(F.collect_list(F.struct("seed", "place", "bare")).alias("places"))
    wanted = _written(wanted.join(classes.select("key", F.col("first").alias("id")), "key"), folder, "bare-places")
    # A passage that goes around changed words may be that much longer in the other text.
    around = keyed.join(wanted, ["id", "key"]).mapInPandas(
        partial(_surroundings, reach=int(min_words / MIN_SIMILARITY)),
        "seed bigint, key bigint, place bigint, bare boolean, start bigint, words array<int>",
    )
    # Rare seeds are compared many to a task, and the places of a very common one block by block.
    lots = 1 + (sizes.agg(F.sum("n")).first()[0] or 0) // BLOCK_PLACES
    blocks = F.ceil(F.col("n") / BLOCK_PLACES)
    dealt = around.join(sizes, "seed").withColumn("block", F.pmod(F.xxhash64("key", "place"), blocks))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
    dealt = dealt.withColumn("lot", F.when(F.col("n") * 16 > BLOCK_PLACES, F.col("seed")).otherwise(F.pmod("seed", F.lit(lots))))
    dealt = dealt.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("n", "with")
    return dealt.groupBy("lot", "low", "high").applyInPandas(
        partial(_compared, min_words=min_words), "key bigint, other bigint, start bigint, stop bigint"
    )


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """``(id, start_word, stop_word, n_words, other_id)`` for each passage that another document repeats.

    A passage is a stretch of ``min_words`` words or more that is at least
    ``MIN_SIMILARITY`` like one of some other document, which has a seed of it too; overlapping and touching
    stretches are one passage, and ``other_id`` is the smallest id of those
    documents.  A document with exact copies is one passage throughout, if it is
    long enough.  Text that only repeats itself is no passage.  Every run of
    ``min_words`` equal words in two documents is part of a passage in both.
    Documents without a passage, null and short texts and rows without an id give
    no rows; repeated rows count once.
    """
    folder = new_run_dir(docs.sparkSession, "passages")
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text")).dropna()
    # A text's hash stands for it, and is its place in the random order of texts.
    keyed = texts.withColumn("key", F.xxhash64("text"))
    rows = keyed.withColumn("row", F.monotonically_increasing_id())
    lists = "seeds array<bigint>, places array<array<bigint>>, anchors array<bigint>, anchor_places array<bigint>"
    kinds = f"id {keyed.schema['id'].dataType.simpleString()}, key bigint, row bigint, n_words bigint, {lists}"
    sketched = _written(rows.mapInArrow(partial(_sketches, min_words=min_words), kinds), folder, "sketches")
    copies = sketched.select("id", "key", "n_words").distinct()
    sides = [F.min("id").alias("first"), F.max("id").alias("last"), F.first("n_words").alias("n_words"), F.min("row").alias("row")]
    classes = _written(sketched.groupBy("key").agg(*sides), folder, "texts")

    # One row of each text will do.
    sketched = sketched.join(classes.select("row"), "row", "left_semi")
    seeded = sketched.select("key", "seeds", "places")
    occurrences = seeded.select("key", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        F.col("s.seeds").alias("seed"), "key", F.col("s.places").alias("places")
    )
    in_order = occurrences.repartitionByRange("seed", "key").sortWithinPartitions("seed", "key")
    joined = _written(
        in_order.mapInArrow(_join_next, "seed bigint, key bigint, places array<bigint>, other bigint, other_places array<bigint>"),
        folder,
        "matches",
    )
    # The few rows at the partitions' ends are joined over those ends.
    ends = joined.filter(F.col("other").isNull()).select("seed", "key", "places").distinct()
    on = Window.partitionBy("seed").orderBy("key")
    nexts = F.array(*[F.struct(F.lead("key", n).over(on).alias("other"), F.lead("places", n).over(on).alias("other_places")) for n in range(1, PARTNERS + 1)])
    over_ends = ends.withColumn("next", nexts).select("seed", "key", "places", F.explode("next").alias("n")).select("seed", "key", "places", "n.*")
    joined = joined.unionByName(over_ends).filter(F.col("other").isNotNull())
    matches = joined.withColumn("place", F.explode("places")).withColumn("other_place", F.explode("other_places"))

    pairs = matches.groupBy("key", "other").agg(F.collect_set(F.struct("place", "other_place")).alias("m"))
    pairs = pairs.filter(F.size("m") > 1).select("key", "other", F.col("m.place").alias("places"), F.col("m.other_place").alias("other_places"))
    chains = pairs.mapInPandas(_chains, "a bigint, b bigint, a_places array<bigint>, b_places array<bigint>")
    chains = _written(chains.withColumn("chain", F.monotonically_increasing_id()), folder, "chains")

    sides = []
    for side, key, places in ((0, "a", "a_places"), (1, "b", "b_places")):
        start = F.greatest(F.element_at(places, 1) - MARGIN, F.lit(0))
        stop = F.element_at(places, -1) + K + MARGIN
        sides.append(chains.select(F.col(key).alias("key"), F.struct("chain", F.lit(side).alias("side"), start.alias("start"), stop.alias("stop")).alias("part")))
    wanted = sides[0].unionByName(sides[1]).groupBy("key").agg(F.collect_list("part").alias("parts"))
    wanted = wanted.join(classes.select("key", F.col("first").alias("id")), "key")
    sliced = keyed.join(wanted, ["id", "key"]).select("text", "parts")
    words = sliced.mapInPandas(_slices, "chain bigint, side int, start bigint, words array<int>").dropDuplicates(["chain", "side"])
    both = words.groupBy("chain").agg(F.sort_array(F.collect_list(F.struct("side", "start", "words"))).alias("sides"))
    aligned = chains.join(both, "chain").drop("chain").mapInPandas(_aligned, "key bigint, other bigint, start bigint, stop bigint")
    aligned = _written(aligned, folder, "stretches")
    aligned = aligned.unionByName(_written(_missed_runs(sketched, keyed, aligned, min_words, folder), folder, "equal-runs"))
    aligned = aligned.unionByName(_around_common_seeds(joined, keyed, classes, aligned, min_words, folder))

    # Stretches that are long enough by themselves and overlap or touch become one passage.
    aligned = aligned.filter(F.col("stop") - F.col("start") >= min_words)
    by_start = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = aligned.withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
    numbered = apart.withColumn("n", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    numbered = numbered.join(classes.select(F.col("key").alias("other"), F.col("first").alias("other_id")), "other")
    merged = numbered.groupBy("key", "n").agg(F.min("start").alias("start"), F.max("stop").alias("stop"), F.min("other_id").alias("other_id"))
    single = classes.filter(F.col("first") == F.col("last")).select("key", F.col("first").alias("id"))
    part = single.join(merged, "key").select("id", "start", "stop", "other_id")
    copied = copies.join(classes.filter((F.col("first") != F.col("last")) & (F.col("n_words") >= min_words)).drop("n_words", "row"), "key")
    other = F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    whole = copied.select("id", F.lit(0).cast("bigint").alias("start"), F.col("n_words").alias("stop"), other.alias("other_id"))
    return part.unionByName(whole).select(
        F.col("id").alias(id_col),
        F.col("start").alias("start_word"),
        F.col("stop").alias("stop_word"),
        (F.col("stop") - F.col("start")).alias("n_words"),
        "other_id",
    )
