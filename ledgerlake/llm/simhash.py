"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits.  Cut into two halves, two fingerprints that differ in
at most three bits have a half that differs in at most one.  So each distinct
fingerprint looks up the 33 values within one bit of each of its halves in a
table keyed by exact halves, and every match is verified over all 64 bits.  A
lookup key has 32 bits, which keeps chance matches rare at billions of
fingerprints, and a fingerprint makes 66 lookups however many documents there
are.  Documents with equal fingerprints are one entry of that table.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, free_name
from ledgerlake.operators.graph import connected_components
from ledgerlake.session import ensure_checkpoint_dir

HASH_SEED = 42
HALF_BITS = 32
#: Shingles hashed at once; bounds the memory that a very long text takes.
BLOCK = 1 << 16
_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), dtype=np.int64)
    # Eight bits of each hash are summed at once, in byte lanes that hold up to 255.
    starts = np.arange(0, len(hashes), 255)
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0)
    return counts.ravel()


def text_fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1]
    stops = ends[width - 1 :]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = map(slice, starts[at : at + BLOCK].tolist(), stops[at : at + BLOCK].tolist())
        hashes = map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(HASH_SEED))
        counts += _bit_counts(np.fromiter(hashes, dtype=np.uint64))
    bits = np.packbits(2 * counts > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Each text's fingerprint as a bigint.  Null and wordless texts get 0."""
    import pyarrow as pa

    def of(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t, shingle_words) for t in texts.cast(pa.binary()).to_pylist()), pa.int64())

    of.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(of, "bigint")(text)


def fingerprint_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a < b`` of the distinct bigint values in column ``fp`` that differ in 1 to ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with one changed bit each find pairs of at most 3 differing bits")
    low = F.col("fp").bitwiseAND(F.lit((1 << HALF_BITS) - 1))
    high = F.shiftrightunsigned("fp", HALF_BITS)
    # The second half's keys start above the first half's, so one join serves both.
    halves = [low, high + F.lit(1 << HALF_BITS)]
    flips = [0] + [1 << b for b in range(HALF_BITS)]
    near = F.array(*[h.bitwiseXOR(F.lit(m)) for h in halves for m in flips])
    probes = prints.select(F.col("fp").alias("a"), F.explode(near).alias("key"))
    table = prints.select(F.col("fp").alias("b"), F.explode(F.array(*halves)).alias("key"))
    return (
        probes.join(table, "key")
        .filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links.  Wordless texts
    share fingerprint 0 and link like any other.  A repeated row gives a
    repeated result row.  A row without an id keeps its fingerprint and takes
    its group's id, which is null if no document of the group has one.  Other
    columns of ``docs`` are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select(col(id_col).alias("id"), fingerprint(col(text_col), shingle_words).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first"))
    links = fingerprint_links(distinct, max_bits).checkpoint()
    both_ways = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        links.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    roots = connected_components(both_ways).withColumnRenamed("vertex", "fp")
    rooted = distinct.join(roots, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Of repeated rows with one id, one stays.  Rows without an id can't stand for
    a group, so all of them stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    key = free_name(docs, "kept_id")
    kept = groups.filter(F.col("component_id") == col(id_col)).select(F.col("component_id").alias(key)).distinct()
    named = docs.join(kept, col(id_col) == F.col(key), "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.filter(col(id_col).isNull()))
