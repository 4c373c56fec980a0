"""Reading the bank's tables with their declared schema.

Each table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  ``load_table`` checks the file against the declared columns and types
and fails loudly on a mismatch, so no job ever runs on silently re-typed data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake import schema


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def check_schema(df: DataFrame, table: str) -> None:
    declared = [(f.name, f.dataType) for f in schema.struct(table).fields]
    found = [(f.name, f.dataType) for f in df.schema.fields]
    if declared != found:
        raise SchemaMismatch(
            f"{table}: expected columns {[(n, t.simpleString()) for n, t in declared]}, "
            f"found {[(n, t.simpleString()) for n, t in found]}"
        )


def load_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Scan one table and verify its declared columns and types."""
    df = spark.read.parquet(table_path(data_dir, table))
    check_schema(df, table)
    return df


def distinct_rows(df: DataFrame) -> DataFrame:
    """Collapse identical repeated rows into one.

    Repeats are exact copies, so a full-row distinct is the exact rule.  It
    hash-partitions on every column, which spreads even a very hot account
    evenly, unlike a dedupe keyed on the account.
    """
    return df.distinct()


class Bank:
    """The bank's tables, read lazily from one data folder.

    ``raw(t)`` is the table as stored; ``table(t, cols)`` is its distinct rows
    projected to the key plus ``cols``, which is what reports consume: a
    repeated row counts once, and only the needed columns are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: dict[str, DataFrame] | None = None,
        assume_distinct: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame] = dict(tables or {})
        # Curated tables hold no repeated rows, so reading them needs no dedupe shuffle.
        self.assume_distinct = assume_distinct

    @classmethod
    def from_frames(cls, spark: SparkSession, assume_distinct: bool = False, **tables: DataFrame) -> "Bank":
        return cls(spark, "", tables, assume_distinct)

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            self._raw[table] = load_table(self.spark, self.data_dir, table)
        return self._raw[table]

    def table(self, table: str, *cols: str) -> DataFrame:
        key = schema.key_column(table)
        df = self.raw(table)
        if cols:
            keep = [key] + [c for c in cols if c != key]
            df = df.select(*keep)
        return df if self.assume_distinct else distinct_rows(df)

    # Short names for the tables most jobs read.
    def ledger(self, *cols: str) -> DataFrame:
        return self.table("ledger_txn", *(cols or ("account_id", "type_id", "amount", "transaction_date")))

    def accounts(self, *cols: str) -> DataFrame:
        return self.table("account", *cols)

    def users(self, *cols: str) -> DataFrame:
        return self.table("bank_user", *cols)

    def with_tables(self, **tables: DataFrame) -> "Bank":
        """A new bundle with some tables replaced; the original is untouched."""
        merged = dict(self._raw)
        merged.update(tables)
        return Bank(self.spark, self.data_dir, merged, self.assume_distinct)


def open_bank(spark: SparkSession, data_dir: str) -> Bank:
    return Bank(spark, data_dir)


def known_types(col: str = "type_id"):
    """Predicate: the ledger row has one of the three known transaction types."""
    return F.col(col).isin(*schema.TRANSACTION_TYPES)
