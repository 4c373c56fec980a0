"""Checking keys and references of new rows without reading the whole history.

Every key that was seen is stored in folders, by ranges of numbers or by hash for
text.  A new slice reads only the folders that its own keys fall into.  References
to transactions that haven't arrived are kept as open, and each slice closes those
it brings the transaction for.  The report is all findings so far plus what is open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.text import ci_ai
from ledgerlake.operators.integrity import VIOLATION_COLUMNS
from ledgerlake.plans.parallel import map_jobs
from ledgerlake.session import ensure_checkpoint_dir, new_run_dir
from ledgerlake.sources import writers
from ledgerlake.sources.tables import Bank

#: Tables that grow by slices.  The others are complete.
ARRIVING = ("ledger_txn", "withdrawal", "transfer", "audit_log", "transfer_request")
#: Numbers in one folder, and folders for text.
KEYS_PER_FOLDER = 1_000_000
TEXT_FOLDERS = 256
#: The folder of texts that may equal others by more than letter case; it is always read.
_OTHER = -1

FINDING = "table_name string, rule string, column_name string, row_id bigint"
OPEN = "table_name string, column_name string, row_id bigint, parent bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _folder(key: str, is_text: bool) -> Column:
    if not is_text:
        return F.floor(F.col(key) / KEYS_PER_FOLDER)
    plain = F.col(key).rlike(r"\A[ -~]*\z")
    return F.when(plain, F.pmod(F.hash(F.lower(key)), F.lit(TEXT_FOLDERS))).otherwise(F.lit(_OTHER)).cast("bigint")


class KeySet:
    """Keys of all slices so far, each with the row that holds it (``key, row_id, variant``)."""

    def __init__(self, b: Bank, root: str, table: str, column: str):
        self.spark, self.path = b.spark, f"{root}/keys/{table}.{column}"
        self.is_text = dict(schema.COLUMNS[table])[column] == "string"

    def stored(self, keys: DataFrame, slice_id: str) -> DataFrame | None:
        """What earlier slices hold in the folders of ``keys``; ``None`` if there were none."""
        attempts = writers.complete_attempts(self.spark, self.path, without=slice_id)
        if not attempts:
            return None
        folders = [r[0] for r in keys.select(_folder("key", self.is_text)).distinct().collect()]
        kind = "string" if self.is_text else "bigint"
        layout = f"key {kind}, row_id bigint, variant bigint, folder bigint"
        every = self.spark.read.schema(layout).option("basePath", self.path).parquet(*attempts)
        every = every.select("key", "row_id", "variant", "folder")
        # Unusual text can equal a text in any folder.
        return (every if _OTHER in folders and self.is_text else every.filter(F.col("folder").isin(*folders, _OTHER))).drop("folder")

    def add(self, rows: DataFrame, slice_id: str) -> None:
        placed = rows.withColumn("folder", _folder("key", self.is_text))
        writers.append_batch(placed, self.path, slice_id, partition_by=["folder"])


def _checked_columns(rows: DataFrame, table: str) -> DataFrame:
    """The keys and references of ``rows``, and a hash of each whole row."""
    others = [c for t, c, *_ in (*schema.UNIQUE_KEYS, *schema.FOREIGN_KEYS) if t == table]
    return rows.select(*dict.fromkeys([schema.key_column(table), *others]), F.xxhash64(*rows.columns).alias("variant"))


def _keyed(rows: DataFrame, table: str, column: str) -> DataFrame:
    key = schema.key_column(table)
    variant = F.col("variant") if column == key else F.lit(0).cast("bigint")
    found = rows.select(F.col(column).alias("key"), F.col(key).cast("bigint").alias("row_id"), variant.alias("variant"))
    # Repeated numbers do no harm.  Text goes to many folders, so it is shuffled into fewer tasks, which write fewer files.
    return found.dropna().distinct() if dict(schema.COLUMNS[table])[column] == "string" else found.dropna()


def _findings(rows: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    names = [F.lit(v).alias(c) for c, v in zip(VIOLATION_COLUMNS, (table, rule, column), strict=False)]
    return rows.select(*names, F.col("row_id").cast("bigint")).distinct()


def _shared_keys(new: DataFrame, keys: KeySet, table: str, column: str, slice_id: str) -> DataFrame:
    """Rows that break a key because of ``new``: other rows of theirs, or earlier ones, have the same key.

    The keys that repeat are written first: their size is then known, so while
    they are few, Spark finds their rows without shuffling all others.
    """
    earlier = keys.stored(new, slice_id)
    rows = new if earlier is None else new.unionByName(earlier)
    rows = rows.withColumn("k", ci_ai("key") if keys.is_text else F.col("key"))
    primary = column == schema.key_column(table)
    differs = "variant" if primary else "row_id"
    shared = rows.groupBy("k").agg(F.min(differs).alias("a"), F.max(differs).alias("z")).filter("a <> z").select("k")
    path = new_run_dir(keys.spark, "repeated-keys")
    shared.write.parquet(path)
    shared = keys.spark.read.parquet(path)
    return _findings(rows.join(shared, "k", "left_semi"), table, "primary_key" if primary else "unique", column)


def check_slice(b: Bank, new: dict[str, DataFrame], root: str, slice_id: str) -> None:
    """Check newly arrived rows of some tables and bring the stored report up to date.

    A slice that was checked completely is skipped, and one that stopped half way
    is finished.  ``b`` gives the tables that don't arrive in slices.
    """
    if writers.has_commit_tagged(b.spark, f"{root}/open", slice_id):
        return
    ensure_checkpoint_dir(b.spark)
    new = dict(zip(new, map_jobs(lambda of: _checked_columns(of[1], of[0]).checkpoint(), new.items()), strict=True))

    def check_key(of: tuple[str, str]) -> DataFrame:
        table, column = of
        keys, rows = KeySet(b, root, table, column), _keyed(new[table], table, column)
        found = _shared_keys(rows, keys, table, column, slice_id)
        keys.add(rows, slice_id)
        return found

    unique = [(t, c) for t, c in schema.UNIQUE_KEYS if t in new]
    findings = map_jobs(check_key, [(t, schema.key_column(t)) for t in new] + unique)

    waiting = [b.spark.createDataFrame([], OPEN)]
    before = writers.version_before(b.spark, f"{root}/open", slice_id)
    if before:
        waiting.append(writers.read_table(b.spark, f"{root}/open", before))
    for table, column, parent in schema.FOREIGN_KEYS:
        if table not in new:
            continue
        refs = new[table].select(F.col(schema.key_column(table)).cast("bigint").alias("row_id"), F.col(column).alias("parent")).dropna()
        if parent == "ledger_txn":
            waiting.append(refs.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "row_id", "parent"))
        elif parent == "transaction_type":
            findings.append(_findings(refs.filter(~F.col("parent").isin(*schema.TRANSACTION_TYPES)), table, "foreign_key", column))
        else:
            known = b.raw(parent).select(F.col(schema.key_column(parent)).alias("parent")).distinct()
            findings.append(_findings(refs.join(known, "parent", "left_anti"), table, "foreign_key", column))
    writers.append_batch(_union([b.spark.createDataFrame([], FINDING), *findings]), f"{root}/findings", slice_id)

    # This slice's transactions are stored by now, so one look at the stored keys answers for all.
    still_open = _union(waiting)
    arrived = KeySet(b, root, "ledger_txn", "id").stored(still_open.select(F.col("parent").alias("key")), slice_id="")
    if arrived is not None:
        still_open = still_open.join(arrived.select(F.col("key").alias("parent")), "parent", "left_anti")
    writers.commit_table(still_open.select("table_name", "column_name", "row_id", "parent").distinct(), f"{root}/open", tag=slice_id)


def key_report(b: Bank, root: str) -> DataFrame:
    """``table_name, rule, column_name, row_id`` of every key or reference that is broken now."""
    waiting = writers.read_table(b.spark, f"{root}/open").withColumn("rule", F.lit("foreign_key"))
    return writers.read_appended(b.spark, f"{root}/findings", FINDING).unionByName(waiting.select(*VIOLATION_COLUMNS)).distinct()
