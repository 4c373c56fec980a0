"""A training mix that meets target weights over a tree of domains, languages and sources.

Budgets flow down the tree.  Children share their parent's tokens by weight, but
none gets more than its subtree can supply, and what it can't take goes to its
siblings.  So a shortage is made up next to where it arises, and reaches an
ancestor's siblings only when a whole subtree is exhausted.  A leaf then takes
whole epochs of its documents and the prefix of one more, each epoch in its own
seeded order.

Only per-leaf totals and a table of ids and token counts are shuffled; a leaf
with a third of all documents is split into many ranges of its order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import col, free_name
from ledgerlake.session import new_run_dir

#: Documents in each range of a leaf's seeded order, on average.
RANGE_DOCS = 4096


def word_count(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\x0c\r")), r"\s+")
    return F.when(F.length(F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))) > 0, F.size(words)).otherwise(0).cast("bigint")


def leaf_budgets(
    leaves: DataFrame, path: list[str], target: Column, weights: dict[tuple[str, ...], float], max_epochs: int
) -> DataFrame:
    """``leaves`` (the path columns and ``supply``) with each leaf's ``budget`` of tokens.

    ``weights`` maps a path from the root to that node's weight among its
    siblings; nodes that it doesn't name weigh 1, and those of weight 0 get
    nothing.
    """
    named = F.create_map(*[x for k, w in weights.items() for x in (F.lit("\x1f".join(k)), F.lit(float(w)))]) if weights else None
    capacity = F.col("supply").cast("double") * max_epochs
    budgets = None
    for depth in range(1, len(path) + 1):
        here, parent = path[:depth], path[: depth - 1]
        place = F.concat_ws("\x1f", *here)
        weight = F.coalesce(named[place], F.lit(1.0)) if named is not None else F.lit(1.0)
        nodes = leaves.groupBy(*here).agg(F.sum(capacity).alias("room")).withColumn("weight", weight)
        nodes = nodes.filter((F.col("weight") > 0) & (F.col("room") > 0))
        nodes = nodes.join(budgets, parent) if parent else nodes.withColumn("given", target.cast("double"))
        # Children in the order in which a rising common level fills them up.
        family = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.col("room") / F.col("weight"), here[-1])
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("full", F.col("room") * rest <= F.col("weight") * (F.col("given") - before))
        spare = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
        sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
        share = F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.greatest(spare, F.lit(0.0)) / sharing)
        budgets = nodes.select(*here, share.alias("given"))
    return leaves.join(budgets, path, "left").select(*leaves.columns, F.coalesce("given", F.lit(0.0)).alias("budget"))


def _place(seed: int, epoch: Column, key: Column) -> Column:
    """A document's place in an epoch's order, from 0 up to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), key), 1)


def _range_of(place: Column, ranges: Column) -> Column:
    return F.floor(place.cast("double") / float(1 << 63) * ranges)


def mix_to_weights(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple[str, ...], float],
    target_share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    columns: tuple[str, str] = ("epoch", "place"),
) -> DataFrame:
    """The documents of a mix, one row for each time a document is read.

    ``levels`` names the tree's levels, from the root down, and the column that
    gives each; null counts as the level's own node, named by an empty string.
    The mix has ``target_share`` times the words of ``docs``, as far as
    ``max_epochs`` readings of each document allow, and never more.  A leaf's
    last epoch ends before the first document that would exceed its budget.

    Added are the ``columns``: the epoch, from 0, and the document's place in
    that epoch's seeded order; columns of ``docs`` with these names are
    replaced.  Texts without words cost nothing and are in every epoch that a
    leaf begins.  Rows that repeat an id are taken or left together.  Leaves
    without any word give no rows.
    """
    spark = docs.sparkSession
    path = [f"level_{k}" for k in range(len(levels))]
    placed = [F.coalesce(c.cast("string"), F.lit("")).alias(p) for p, c in zip(path, levels.values(), strict=True)]
    light = _written(docs.select(*placed, col(id_col).alias("id"), word_count(col(text_col)).alias("tokens")), "mix-tokens")

    leaves = light.groupBy(*path).agg(F.sum("tokens").alias("supply"), F.count(F.lit(1)).alias("n_docs"))
    total = leaves.agg(F.sum("supply").alias("total")).first()["total"] or 0
    budgets = leaf_budgets(leaves, path, F.lit(total * target_share), weights, max_epochs).filter(F.col("budget") > 0)
    # A millionth of a word is allowed for rounding, so that a budget of n whole epochs gives n.
    budget = F.col("budget") + 1e-6
    plan = _written(
        budgets.withColumn("epochs", F.least(F.floor(budget / F.col("supply")).cast("int"), F.lit(max_epochs)))
        .withColumn("rest", F.greatest(budget - F.col("epochs") * F.col("supply"), F.lit(0.0)))
        .withColumn("ranges", F.ceil(F.col("n_docs") / RANGE_DOCS))
        .select(*path, "epochs", "rest", "ranges"),
        "mix-plan",
    )

    # Where the last epoch's prefix ends: first in which range of its order, then at which place there.
    last = light.join(plan, path).withColumn("place", _place(seed, F.col("epochs"), F.col("id")))
    last = last.withColumn("range", _range_of(F.col("place"), F.col("ranges")))
    sums = last.groupBy(*path, "range", "rest").agg(F.sum("tokens").alias("own"))
    sums = sums.withColumn("before", F.sum("own").over(Window.partitionBy(*path).orderBy("range")) - F.col("own"))
    cut = sums.filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("own") > F.col("rest")))
    # Documents that tie for a place are summed together.
    in_order = F.sum("tokens").over(Window.partitionBy(*path).orderBy("place"))
    within = last.join(cut.select(*path, "range", "before"), [*path, "range"]).withColumn("sum", F.col("before") + in_order)
    ends = within.groupBy(*path).agg(
        F.first("range").alias("cut"), F.max(F.when(F.col("sum") <= F.col("rest"), F.col("place"))).alias("end")
    )
    # One row for each leaf: read back, its size is known, and Spark can spare the texts a shuffle.
    shares = _written(plan.join(ends, path, "left"), "mix-shares")

    names = {x: free_name(docs, x) for x in shares.columns}
    epoch, place = columns
    leaf_of = {names[p]: c for p, c in zip(path, placed, strict=True)}
    joined = docs.withColumns(leaf_of).drop(*columns).join(shares.withColumnsRenamed(names), list(leaf_of))
    leaf = {k: F.col(v) for k, v in names.items()}
    mixed = joined.withColumn(epoch, F.explode(F.sequence(F.lit(0), leaf["epochs"])))
    mixed = mixed.withColumn(place, _place(seed, F.col(epoch), col(id_col)))
    own_range = _range_of(F.col(place), leaf["ranges"])
    in_prefix = (own_range < leaf["cut"]) | ((own_range == leaf["cut"]) & (F.col(place) <= leaf["end"]))
    # An epoch begins only if a word of it can still be read.
    begins = (leaf["epochs"] < max_epochs) & (leaf["rest"] >= 1)
    return mixed.filter((F.col(epoch) < leaf["epochs"]) | (begins & in_prefix)).drop(*names.values())


def _written(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
