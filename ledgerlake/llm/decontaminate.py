"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

Test items are cut into windows of consecutive words.  All windows form one
automaton, and each document's normalised text runs through it once, whatever
the number of items.  Normalising changes bytes one for one, so a hit's place in
the original text follows from its word number.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, free_name, plain_bytes
from ledgerlake.session import ensure_checkpoint_dir

WINDOW_WORDS = 10
#: Item text that one automaton holds.  Larger test sets are scanned in several passes.
BLOCK_CHARS = 4_000_000

RESULT = (
    "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
    "spans:array<struct<start:bigint,stop:bigint>>,word_runs:array<struct<start:bigint,stop:bigint>>>"
)


class ItemAutomaton:
    """One automaton over the windows of all items, whose letters are word numbers.

    A state for each word instead of each character keeps it about ten times smaller.
    """

    def __init__(self, items: list[tuple[int, bytes]], width: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        several: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in plain_bytes(text).split())
            own = (min(len(words), width), {item_id})
            for at in range(max(1, len(words) - width + 1) if words else 0):
                window = words[at : at + width]
                held = self.automaton.get(window, None)
                if held is None:
                    self.automaton.add_word(window, own)
                elif window in several:
                    several[window].add(item_id)
                else:
                    several[window] = held[1] | {item_id}
                    self.automaton.add_word(window, (held[0], several[window]))
        if len(self.automaton):
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, tuple[int, set[int]]]]:
        """Each window in ``words``: the number of its last word, its length and the items that hold it."""
        if not words or not len(self.automaton):
            return []
        return list(self.automaton.iter(tuple([self.numbers.get(w, 0) for w in words])))


#: The automaton that this Python worker built last, by its name, for the tasks that follow.
_built: dict[str, ItemAutomaton] = {}


def _runs(mask: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return [(int(a), int(b)) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def scan_text(automaton: ItemAutomaton, text: bytes | None, before: dict | None = None) -> dict:
    """What one text shares with the automaton's items, added to an earlier pass's result."""
    plain = plain_bytes(text or b"")
    words = plain.split()
    found, items = automaton.find(words), set(before["items"]) if before else set()
    if not found:
        return before or {"n_words": len(words), "n_hit": 0, "items": [], "spans": [], "word_runs": []}
    hit = np.zeros(len(words) + 1, dtype=np.int32)
    for last, (width, ids) in found:
        hit[last + 1 - width] += 1
        hit[last + 1] -= 1
        items.update(ids)
    for run in before["word_runs"] if before else []:
        hit[run["start"]] += 1
        hit[run["stop"]] -= 1
    runs = _runs(np.cumsum(hit)[:-1] > 0)
    # Word numbers back to character offsets of the original text.
    raw = np.frombuffer(text, dtype=np.uint8)
    starts_stops = np.flatnonzero(np.diff(np.concatenate(([32], np.frombuffer(plain, dtype=np.uint8), [32])) != 32))
    char_at = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return {
        "n_words": len(words),
        "n_hit": sum(b - a for a, b in runs),
        "items": sorted(items),
        "spans": [
            {"start": int(char_at[starts_stops[2 * a]]), "stop": int(char_at[starts_stops[2 * b - 1]])} for a, b in runs
        ],
        "word_runs": [{"start": a, "stop": b} for a, b in runs],
    }


def _scanner(shared, width: int, text: Column, before: Column | None) -> Column:
    """A column that scans ``text`` for windows of the items in the broadcast ``shared``."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    arrow_type = to_arrow_type(_parse_datatype_string(RESULT))
    name = uuid.uuid4().hex

    def scan(texts, earlier=None):
        if name not in _built:
            _built.clear()
            _built[name] = ItemAutomaton(shared.value, width)
        texts = texts.cast(pa.binary()).to_pylist()
        earlier = earlier.to_pylist() if earlier is not None else [None] * len(texts)
        return pa.array([scan_text(_built[name], t, e) for t, e in zip(texts, earlier, strict=True)], arrow_type)

    if before is None:

        def first(texts: pa.Array) -> pa.Array:
            return scan(texts)

        first.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(first, RESULT)(text)

    def later(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return scan(texts, earlier)

    later.__annotations__ = {"texts": pa.Array, "earlier": pa.Array, "return": pa.Array}
    return F.arrow_udf(later, RESULT)(text, before)


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    into: str,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with a struct column ``into``: what each text shares with the test items.

    Its fields: ``n_words``; ``n_hit``, the words inside any item window;
    ``items``, the ids of items with a window in the text; ``spans``, the hit
    passages as character offsets of the original text; ``word_runs``, the same
    in word numbers.  Null and empty texts have no words and no hits.  Items
    without words or without an id match nothing.  A column of ``docs`` that is
    already named ``into`` is replaced.

    The items of one pass are broadcast, at most about ``block_chars``
    characters of them.  A larger test set takes several passes, each written
    to the shared folder before the next.
    """
    spark = docs.sparkSession
    texts = items.select(col(item_id_col).cast("bigint").alias("id"), col(item_text_col).alias("text")).dropna()
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = max(1, -(-total // block_chars))
    out = docs
    for k in range(passes):
        block = texts.filter(F.pmod(F.xxhash64("id"), F.lit(passes)) == k) if passes > 1 else texts
        shared = spark.sparkContext.broadcast([(r.id, r.text.encode()) for r in block.toLocalIterator()])
        before = F.col(into) if k else None
        out = out.withColumn(into, _scanner(shared, window_words, col(text_col), before))
        if k < passes - 1:
            ensure_checkpoint_dir(spark)
            out = out.checkpoint()
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a window of any test item."""
    into = free_name(docs, "passages")
    return find_benchmark_passages(docs, items, into, **options).filter(F.col(into)["n_hit"] == 0).drop(into)
