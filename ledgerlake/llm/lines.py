"""Lines that many documents repeat, counted in levelled sorted runs of line hashes.

Every batch of documents adds one run: its distinct line hashes, in hash order,
with the number of documents that hold each.  Lines that are already known to be
common need no more counting, so the batch is merge-anti-joined with those of the
earlier runs first.  When a level has gathered
``fanout`` runs, they are merged into one run of the next level, so a line hash
is rewritten only a logarithmic number of times and a lookup joins few runs.
Documents lose the lines whose hashes the runs have counted often enough.  All
of it is DataFrame expressions; only hashes and line numbers are shuffled by
line, and each text once by document.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, free_name
from ledgerlake.session import new_run_dir

STRIPPED = " \t\n\x0b\x0c\r"
#: Two independent 64-bit hashes stand for a line, so that chance never merges two lines.
HASH = ["h1", "h2"]
DOC = ["id", "text_hash"]


def line_key(line: Column) -> Column:
    """A line as it is compared: stripped of white space, A-Z in lower case."""
    stripped = F.btrim(line, F.lit(STRIPPED))
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def line_hashes(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line with a key of ``min_chars`` or more: document, line number from 0, and hash."""
    texts = docs.select(col(id_col).alias("id"), F.xxhash64(col(text_col)).alias("text_hash"), col(text_col).alias("text"))
    lines = texts.select(*DOC, F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    keyed = lines.select(*DOC, "at", line_key(F.col("line")).alias("key")).filter(F.length("key") >= min_chars)
    return keyed.select(*DOC, "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"))


class LineRuns:
    """Runs of ``(h1, h2, n_docs)`` by level, each a Parquet folder sorted by hash.

    A line that ``min_docs`` documents of one run hold is common.  It lies in a
    folder of its own within the run, and later batches leave it out.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4, min_docs: int = 10):
        self.spark, self.fanout, self.min_docs = spark, fanout, min_docs
        self.folder = folder or new_run_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def add(self, hashes: DataFrame) -> None:
        """Add a batch's run, then merge every level that is full."""
        once = hashes.select(*DOC, *HASH).distinct()
        counts = once.groupBy(*HASH).agg(F.count(F.lit(1)).alias("n_docs"))
        if self._paths():
            # After counting, so that a line of very many documents is one row here.
            common = self._rows(self._paths()).filter("common").select(*HASH)
            counts = counts.join(common.hint("merge"), HASH, "left_anti")
        self._write(counts, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def common(self, min_docs: int | None = None) -> DataFrame:
        """The hashes that ``min_docs`` documents or more hold over all runs; no more than the runs' own ``min_docs``."""
        min_docs = self.min_docs if min_docs is None else min_docs
        if min_docs > self.min_docs:
            raise ValueError(f"these runs count lines up to {self.min_docs} documents only, not {min_docs}")
        return self._merged(self._paths()).filter(F.col("n_docs") >= min_docs).select(*HASH)

    def _paths(self) -> list[str]:
        return [path for level in self.levels for path in level]

    def _rows(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema("h1 bigint, h2 bigint, n_docs bigint, common boolean")
        return reduce(DataFrame.unionByName, [reader.parquet(p) for p in paths])

    def _merged(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], "h1 bigint, h2 bigint, n_docs bigint")
        return self._rows(paths).groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self._written}"
        self._written += 1
        split = counts.withColumn("common", F.col("n_docs") >= self.min_docs)
        split.sortWithinPartitions("common", *HASH).write.partitionBy("common").parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted numbers in ``dropped``, in one pass.

    The stretches between dropped lines are sliced out and put together.  Both
    arrays sit in a one-element array, so that neither is computed again for
    each stretch.
    """

    def stretches(x: Column) -> Column:
        def stretch(end: Column, i: Column) -> Column:
            start = F.when(i == 0, F.lit(0)).otherwise(F.element_at(x["ends"], i) + 1)
            return F.slice(x["lines"], start + 1, end - start)

        return F.flatten(F.transform(x["ends"], stretch))

    ends = F.concat(dropped, F.array(F.size(lines)))
    return F.flatten(F.transform(F.array(F.struct(lines.alias("lines"), ends.alias("ends"))), stretches))


def drop_common_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    batches: int = 4,
    runs: LineRuns | None = None,
    counts: tuple[str, str] | None = None,
) -> DataFrame:
    """``docs`` without the lines that ``min_docs`` documents or more share.

    Lines are compared by :func:`line_key`; those shorter than ``min_chars``
    stay.  The documents enter ``runs`` in ``batches``; pass the runs of earlier
    deliveries to count those documents' lines too.  A null or empty text is one
    empty line and stays as it is.  Rows that repeat id and text count as one
    document and are all cleaned.  ``counts`` names two columns to add: the
    lines before dropping, and those dropped; columns of ``docs`` with these
    names are replaced.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, min_docs=min_docs)
    path = new_run_dir(spark, "line-hashes")
    line_hashes(docs, id_col, text_col, min_chars).write.parquet(path)
    hashes = spark.read.parquet(path)
    for k in range(batches):
        runs.add(hashes.filter(F.pmod(F.col("text_hash"), F.lit(batches)) == k))
    dropped = (
        hashes.join(runs.common(min_docs).hint("merge"), HASH)
        .groupBy(*DOC)
        .agg(F.sort_array(F.collect_set("at")).alias("dropped"))
    )
    t_id, t_hash, t_dropped = (free_name(docs, x) for x in ("dropped_id", "dropped_text_hash", "dropped_lines"))
    dropped = dropped.toDF(t_id, t_hash, t_dropped)
    same = col(id_col).eqNullSafe(F.col(t_id)) & (F.xxhash64(col(text_col)) == F.col(t_hash))
    joined = docs.join(dropped, same, "left")
    lines = F.split(col(text_col), "\n", -1)
    kept = F.when(F.col(t_dropped).isNull(), col(text_col)).otherwise(
        F.array_join(_without(lines, F.col(t_dropped)), "\n")
    )
    added = {}
    if counts:
        added = {
            counts[0]: F.when(col(text_col).isNull(), F.lit(1)).otherwise(F.size(lines)).cast("bigint"),
            counts[1]: F.when(F.col(t_dropped).isNull(), F.lit(0)).otherwise(F.size(t_dropped)).cast("bigint"),
        }
    return joined.withColumns({**added, text_col: kept}).drop(t_id, t_hash, t_dropped)
