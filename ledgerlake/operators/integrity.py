"""Integrity rules of the bank's schema, run as validation jobs.

Parquet tables cannot enforce keys, so each declared constraint becomes a
job that reports offenders as ``table_name, rule, column_name, row_id`` (the
row's first column).  Every rule is one scan of its table plus, for keys, one
aggregation; nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.text import ci_ai, folded_key
from ledgerlake.session import new_run_dir
from ledgerlake.sources.tables import Bank

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _violations(df: DataFrame, table: str, rule: str, column: str, row_id: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        F.col(row_id).cast("bigint").alias("row_id"),
    )


def check_not_null(b: Bank) -> DataFrame:
    """Every NULL in a required column, one row per table, column and row."""
    frames = []
    for table in schema.TABLES:
        key = schema.key_column(table)
        cols = schema.required_columns(table)
        nulls = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
        )
        frames.append(
            b.raw(table)
            .select(F.col(key).alias("row_id"), F.explode(nulls).alias("column_name"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("not_null").alias("rule"),
                "column_name",
                F.col("row_id").cast("bigint"),
            )
        )
    return _union(frames).distinct()


def check_primary_keys(b: Bank) -> DataFrame:
    """Key values held by two or more rows, telling exact repeats from conflicts.

    All rows are only counted by key.  The keys that repeat are written first:
    their size is then known, so while they are few, Spark finds and compares
    their rows without shuffling any table.
    """
    counted = [
        b.raw(table).groupBy(F.lit(table).alias("table_name"), F.col(schema.key_column(table)).alias("key")).count() for table in schema.TABLES
    ]
    path = new_run_dir(b.spark, "repeated-keys")
    _union(counted).filter("key IS NOT NULL AND count >= 2").select("table_name", "key").write.parquet(path)
    frames = []
    for table in schema.TABLES:
        key = schema.key_column(table)
        cols = [c for c, _ in schema.COLUMNS[table]]
        repeated = b.spark.read.parquet(path).filter(F.col("table_name") == table).select(F.col("key").alias(key))
        frames.append(
            b.raw(table)
            .join(repeated, key, "left_semi")
            .groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("same"))
            .groupBy(key)
            .agg(F.sum("same").alias("copies"), F.count(F.lit(1)).alias("variants"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("primary_key").alias("rule"),
                F.lit(key).alias("column_name"),
                F.col(key).cast("bigint").alias("row_id"),
                F.col("copies").cast("bigint"),
                (F.col("variants") == 1).alias("identical"),
            )
        )
    return _union(frames)


def _unique_key(col: str, table: str):
    kind = dict(schema.COLUMNS[table])[col]
    return ci_ai(col) if kind == "string" else F.col(col)


def check_unique(b: Bank) -> DataFrame:
    """Rows sharing a declared unique key value with a row of another id.

    Text compares ignoring case and accents; white space is significant.  The
    members of each colliding group are found with a semi-join back to the
    groups, so a large group never gathers into one row.
    """
    frames = []
    for table, col in schema.UNIQUE_KEYS:
        key = schema.key_column(table)
        pairs = (
            b.raw(table)
            .select(F.col(key).alias("row_id"), _unique_key(col, table).alias("k"))
            .filter(F.col("k").isNotNull() & F.col("row_id").isNotNull())
            .distinct()
        )
        shared = pairs.groupBy("k").agg(F.count_distinct("row_id").alias("n")).filter(F.col("n") >= 2).select("k")
        frames.append(_violations(pairs.join(shared, "k", "left_semi"), table, "unique", col, "row_id"))
    return _union(frames).distinct()


def _parent_ids(b: Bank, parent: str) -> DataFrame:
    if parent == "transaction_type":
        return b.spark.createDataFrame([(t,) for t in schema.TRANSACTION_TYPES], "pid bigint")
    return b.raw(parent).select(F.col(schema.key_column(parent)).alias("pid")).distinct()


def _orphans(b: Bank, include_types: bool) -> DataFrame:
    """References to missing parents.

    Only distinct values are looked up, one anti-join per parent table.  The
    missing ones are written first: their size is then known, so while they are
    few, Spark finds the rows that hold them without shuffling any table.
    """
    by_parent: dict[str, list[DataFrame]] = {}
    for table, col, parent in schema.FOREIGN_KEYS:
        if parent == "transaction_type" and not include_types:
            continue
        key = schema.key_column(table)
        by_parent.setdefault(parent, []).append(
            b.raw(table)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(key).cast("bigint").alias("row_id"),
                F.col(col).alias("pid"),
            )
            .filter(F.col("pid").isNotNull())
        )
    value = ["table_name", "column_name", "pid"]
    missing = [
        _union(refs).select(*value).distinct().join(_parent_ids(b, parent), "pid", "left_anti").select(*value)
        for parent, refs in by_parent.items()
    ]
    path = new_run_dir(b.spark, "missing-parents")
    _union(missing).write.parquet(path)
    rows = _union([r for refs in by_parent.values() for r in refs])
    return rows.join(b.spark.read.parquet(path), value).select(
        "table_name", F.lit("foreign_key").alias("rule"), "column_name", "row_id"
    )


def check_foreign_keys(b: Bank) -> DataFrame:
    """References to rows that do not exist; a NULL reference passes."""
    return _orphans(b, include_types=True).distinct()


def check_domains(b: Bank) -> DataFrame:
    """Clients whose sex is not M, F or O (ignoring case and accents); NULL passes."""
    bad = b.raw("bank_user").filter(F.col("sex").isNotNull() & ~ci_ai("sex").isin(*schema.SEX_VALUES))
    return _violations(bad, "bank_user", "domain", "sex", "id").distinct()


def check_column_bounds(b: Bank) -> DataFrame:
    """Text values longer than their declared size, in Unicode code points."""
    frames = []
    for table, sizes in schema.TEXT_SIZES.items():
        key = schema.key_column(table)
        over = F.filter(
            F.array(
                *[
                    F.when(F.char_length(c) > size, F.struct(F.lit(c).alias("c"), F.char_length(c).alias("n")))
                    for c, size in sizes.items()
                ]
            ),
            lambda x: x.isNotNull(),
        )
        frames.append(
            b.raw(table)
            .select(F.col(key).alias("row_id"), F.explode(over).alias("v"))
            .select(
                F.lit(table).alias("table_name"),
                F.lit("too_long").alias("rule"),
                F.col("v.c").alias("column_name"),
                F.col("row_id").cast("bigint"),
                F.col("v.n").cast("int").alias("length"),
            )
        )
    return _union(frames).distinct()


def row_rule_violations(b: Bank) -> DataFrame:
    """Rules that look at one row at a time, all evaluated in a single scan per table.

    Not-null, text size, the sex domain and the fixed transaction types are
    flags on the same row, so each table is read once for all of them.
    """
    frames = []
    for table in schema.TABLES:
        key = schema.key_column(table)
        flags = [
            F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
            for c in schema.required_columns(table)
        ]
        flags += [
            F.when(F.char_length(c) > size, F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
            for c, size in schema.TEXT_SIZES.get(table, {}).items()
        ]
        if table == "bank_user":
            bad_sex = F.col("sex").isNotNull() & ~ci_ai("sex").isin(*schema.SEX_VALUES)
            flags.append(F.when(bad_sex, F.struct(F.lit("domain").alias("rule"), F.lit("sex").alias("column_name"))))
        for child, col, parent in schema.FOREIGN_KEYS:
            if child == table and parent == "transaction_type":
                unknown = F.col(col).isNotNull() & ~F.col(col).isin(*schema.TRANSACTION_TYPES)
                flags.append(F.when(unknown, F.struct(F.lit("foreign_key").alias("rule"), F.lit(col).alias("column_name"))))
        found = F.filter(F.array(*flags), lambda x: x.isNotNull())
        frames.append(
            b.raw(table)
            .select(F.col(key).cast("bigint").alias("row_id"), F.explode(found).alias("v"))
            .select(F.lit(table).alias("table_name"), F.col("v.rule").alias("rule"), F.col("v.column_name").alias("column_name"), "row_id")
        )
    return _union(frames)


def _reference_violations(b: Bank) -> DataFrame:
    """Foreign keys that need a parent table (the fixed types are row rules)."""
    return _orphans(b, include_types=False)


def validate_bank_tables(b: Bank) -> DataFrame:
    """Every integrity rule over all tables as one set of violations."""
    conflicts = (
        check_primary_keys(b).filter(~F.col("identical")).select(*VIOLATION_COLUMNS)
    )
    return _union(
        [
            row_rule_violations(b),
            check_unique(b),
            _reference_violations(b),
            conflicts,
        ]
    ).distinct()


def dedupe_counts(b: Bank) -> DataFrame:
    """Per table: all rows, distinct rows and how many repeats were removed."""
    frames = []
    for table in schema.TABLES:
        raw = b.raw(table)
        counts = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("c")).agg(
            F.sum("c").alias("rows_in"), F.count(F.lit(1)).alias("rows_out")
        )
        frames.append(
            counts.select(
                F.lit(table).alias("table_name"),
                F.coalesce(F.col("rows_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                F.col("rows_out").cast("bigint"),
                (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("rows_out")).cast("bigint").alias("removed"),
            )
        )
    return _union(frames)


def email_collision_groups(b: Bank) -> DataFrame:
    """Clients whose emails are one address once case, accents and padding are ignored."""
    keyed = (
        b.raw("bank_user")
        .select("id", "email")
        .filter(F.col("email").isNotNull())
        .distinct()
        .withColumn("email_key", folded_key(F.col("email")))
    )
    shared = (
        keyed.groupBy("email_key")
        .agg(F.count_distinct("id").alias("clients"))
        .filter(F.col("clients") >= 2)
        .select("email_key")
    )
    return (
        keyed.join(shared, "email_key", "left_semi")
        .groupBy("email_key")
        .agg(F.array_sort(F.collect_set("id")).alias("user_ids"))
        .withColumn("clients", F.size("user_ids").cast("bigint"))
    )
