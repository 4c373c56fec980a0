"""Insert-side rules: column defaults and keyed upserts.

Spark has no ``DEFAULT`` or ``ON DUPLICATE KEY UPDATE`` for Parquet, so
these are DataFrame transformations applied to a batch before it is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.functions.text import ci_ai


def apply_defaults(rows: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Complete a batch that omits columns with the declared defaults.

    Only columns absent from the batch take their default; a column that is
    present keeps its values, NULLs included.  Time defaults use ``now`` (the
    batch's load time) or the session's local timestamp.
    """
    declared = schema.struct(table)
    defaults = schema.DEFAULTS.get(table, {})
    cols = []
    for field in declared.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value = defaults[field.name]
            lit = (now if now is not None else F.localtimestamp()) if value is None else F.lit(value)
            cols.append(lit.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def upsert_by_key(target: DataFrame, rows: DataFrame, key: Column, order: str = "id") -> DataFrame:
    """Apply ``rows`` to ``target`` as inserts keyed by ``key``.

    Rows are applied after the target's, in ``order``.  The first row holding
    a key (the target's, if it has one) fixes the key's id; every column but
    the id comes from the last row applied.  Applying the same rows again
    changes nothing.  A NULL key never matches: such rows stand alone.
    """
    cols = [c for c in target.columns if c != order]
    both = target.withColumn("_src", F.lit(0)).unionByName(rows.select(*target.columns).withColumn("_src", F.lit(1)))
    keyed = both.withColumn("_k", key).withColumn("_solo", F.when(F.col("_k").isNull(), F.col(order)))
    seq = F.struct(F.col("_src"), F.col(order))
    merged = keyed.groupBy("_k", "_solo").agg(
        F.min_by(F.col(order), seq).alias(order),
        F.max_by(F.struct(*cols), seq).alias("_last"),
    )
    return merged.select(order, *[F.col(f"_last.{c}").alias(c) for c in cols])


def upsert_users_by_email(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Merge a client feed keyed by email, ignoring case and accents (not spaces)."""
    feed = users.distinct()
    target = existing if existing is not None else feed.sparkSession.createDataFrame([], feed.schema)
    return upsert_by_key(target, feed, ci_ai("email"))


def assign_ids(rows: DataFrame, target: DataFrame, order: list[Column], id_col: str = "id") -> DataFrame:
    """Number new rows after the highest ``id_col`` of ``target``, consecutively, in ``order``.

    The highest id is a scalar subquery (one value); the numbering itself is
    the distributed gap-free row number, never a single-partition sort.
    """
    from ledgerlake.operators.sequence import number_after

    start = target.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return number_after(rows.drop(id_col) if id_col in rows.columns else rows, order, start, id_col)


def insert_rows(target: DataFrame, rows: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """A multi-row insert with a column list: defaults for omitted columns, then appended."""
    return target.unionByName(apply_defaults(rows, table, now))
