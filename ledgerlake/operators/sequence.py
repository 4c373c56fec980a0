"""Global ordinal numbers without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned by the order key (Spark samples the key to
pick balanced bounds, so a hot value is split by the tie-breaking columns),
each partition numbers its rows locally, and a small table of per-partition
counts gives each partition its starting offset.  The sorted frame is
checkpointed to the shared folder first, so both passes see the same
partitions even if an executor is lost and a stage recomputes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... in the given total order, with no gaps.

    ``order`` must be a total order (end it with a unique column) for the
    numbering to be deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    tagged = tagged.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so a global window is cheap.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_mid", "_part", "_pos", "_offset")
    )


def number_after(df: DataFrame, order: list[Column], start: Column | int, name: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the given order."""
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = global_row_number(df, order, "_rn")
    return numbered.withColumn(name, (start_col + F.col("_rn")).cast("bigint")).drop("_rn")


def id_bucket(col: str) -> Column:
    """Ranges of a million ids, for ``running_aggregate``."""
    return F.floor(F.col(col) / 1_000_000)


def running_aggregate(
    df: DataFrame,
    order: list[str],
    value: str,
    out: str,
    bucket: Column,
    keys: list[str] | None = None,
    how: str = "sum",
    inclusive: bool = True,
    parts: int | None = None,
) -> DataFrame:
    """Running sum or max of ``value`` in ``order``, optionally restarted per ``keys``.

    ``value`` is a long or a timestamp, and a null key counts as a value.  With
    ``inclusive=False`` each row gets the aggregate of the strictly earlier rows
    (NULL for the first).  ``bucket`` must never fall as ``order`` rises, such as
    the day of a time or a range of ids.  Rows are aggregated within their bucket,
    and what earlier buckets hold is added from one total for each bucket, so a
    key with a third of all rows is spread over as many tasks as it has buckets.
    ``parts`` is the number of tasks, by default left to Spark.
    """
    keys = keys or []
    fold = F.sum if how == "sum" else F.max
    # Rows that come dealt by key alone would stay so for the window, a busy key in one task.
    rows = df.withColumn("_bucket", bucket)
    dealt = rows.repartition(parts, *keys, "_bucket") if parts else rows.repartition(*keys, "_bucket")
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    within = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt if parts else rows).groupBy(*keys, "_bucket").agg(fold(value).alias("_total"))
    carried = (
        (totals.repartition(parts, *keys) if parts and keys else totals)
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_bucket").alias("_at"), fold("_total").over(before).alias("_carry"))
        .filter(F.col("_carry").isNotNull())
    )
    same = F.col("_bucket") == F.col("_at")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    joined = dealt.withColumn("_own", fold(value).over(within)).join(carried, same, "left")
    own, carry = F.col("_own"), F.col("_carry")
    both = F.coalesce(own + carry, own, carry) if how == "sum" else F.greatest(own, carry)
    return joined.withColumn(out, both).drop("_bucket", "_own", "_at", "_carry", *[f"_of_{k}" for k in keys])
