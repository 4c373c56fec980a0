"""Transfers whose money can come back to its sender through other clients.

A chain of up to four transfers that returns is two *legs* that meet: one from
the sender to some client, one from there back.  A leg is one transfer, or two
with a client in between.  Of a cycle's clients the busiest is always made an
end of the legs, never the one in between, so a client with a third of all
transfers doesn't pair each incoming transfer with each outgoing one.  For each
transfer only the earliest way on to each client is kept, which no later one can
beat.  All lookups by time are windows over two clients and a stretch of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake import schema
from ledgerlake.operators.common import account_owners
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.tables import Bank

DAY = 24 * 3600 * 1_000_000


def sent_transfers(b: Bank) -> DataFrame:
    """``transfer_id, transaction_id, src, dst, amount, sent_at`` of transfers between two different known clients."""
    details = b.table("transfer", "transaction_id", "user_destination_id").withColumnRenamed("id", "transfer_id")
    ledger = b.ledger().filter(F.col("type_id") == schema.TRANSFER).withColumnRenamed("id", "transaction_id")
    users = b.raw("bank_user").select(F.col("id").alias("user_destination_id")).distinct()
    return (
        details.join(ledger, "transaction_id")
        .join(account_owners(b), "account_id")
        .join(users, "user_destination_id", "left_semi")
        .filter(F.col("owner") != F.col("user_destination_id"))
        .select(
            "transfer_id", "transaction_id", F.col("owner").alias("src"), F.col("user_destination_id").alias("dst"),
            "amount", F.col("transaction_date").alias("sent_at"),
        )
    )


def _period(at: str, span: int) -> Column:
    """The start of the stretch of ``span`` that a time lies in."""
    return F.col(at) - F.pmod(F.col(at), F.lit(span))


def _this_and_last(at: str, span: int) -> Column:
    """The periods from which a time can be reached within ``span``."""
    return F.explode(F.array(_period(at, span), _period(at, span) - span)).alias("period")


def first_after(asks: DataFrame, at: str, events: DataFrame, keys: list[str], out: str, span: int) -> DataFrame:
    """``asks`` with the smallest ``value`` of the ``events`` with equal keys after ``at``, where there is one.

    ``events`` has the keys, ``time`` and ``value``.  All events up to ``span``
    after ``at`` count, and some later ones.
    """
    events = events.select(*keys, _this_and_last("time", span), "time", "value")
    rows = asks.withColumns({"period": _period(at, span), "time": F.col(at), "asks": F.lit(True)})
    later = Window.partitionBy(*keys, "period").orderBy(F.desc("time")).rangeBetween(Window.unboundedPreceding, -1)
    found = rows.unionByName(events, allowMissingColumns=True).withColumn(out, F.min("value").over(later))
    return found.filter(F.col("asks") & F.col(out).isNotNull()).drop("period", "time", "asks", "value")


def _reversed(edges: DataFrame) -> DataFrame:
    """The same transfers seen backwards in time."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), (-F.col("at")).alias("at"), (~F.col("up")).alias("up"))


def _two_steps(edges: DataFrame, span: int) -> DataFrame:
    """``src, mid, dst, depart, arrive``: each transfer's earliest way on to each client busier than its recipient."""
    onward = edges.filter("up").select(F.col("src").alias("mid"), "dst", "at")
    reachable = onward.select("mid", "dst", _this_and_last("at", span)).distinct()
    first = edges.select("src", F.col("dst").alias("mid"), F.col("at").alias("depart"), _period("at", span).alias("period"))
    asks = first.join(reachable, ["mid", "period"]).filter(F.col("src") != F.col("dst")).drop("period")
    events = onward.select("mid", "dst", F.col("at").alias("time"), F.col("at").alias("value"))
    return first_after(asks, "depart", events, ["mid", "dst"], "arrive", span)


def _around(edges: DataFrame, legs: DataFrame, span: int) -> DataFrame:
    """``src, dst, last, depart, end``: cycles of four that begin and end at a client less busy than the last sender.

    A transfer from ``src`` to ``dst`` is followed by a leg to ``last``, and that by a transfer back to ``src``.
    """
    back = edges.filter("not up").select(F.col("src").alias("last"), F.col("dst").alias("src"), "at")
    senders = back.select("last", "src", _this_and_last("at", span)).distinct()
    first = edges.select("src", "dst", F.col("at").alias("depart"), _period("at", span).alias("period"))
    asks = first.join(senders, ["src", "period"]).filter(F.col("last") != F.col("dst")).drop("period")
    between = legs.select(F.col("src").alias("dst"), F.col("dst").alias("last"), F.col("depart").alias("time"), F.col("arrive").alias("value"))
    met = first_after(asks, "depart", between, ["dst", "last"], "met", span)
    home = back.select("last", "src", F.col("at").alias("time"), F.col("at").alias("value"))
    return first_after(met, "met", home, ["last", "src"], "end", span).drop("met")


def returning_transfers(b: Bank, days: int = 30) -> DataFrame:
    """Transfers that start a chain of two to four back to their sender within ``days``.

    Each transfer of a chain is sent by the recipient of the one before, and
    later.  ``returned_at`` is the earliest time at which a chain ends, and
    ``steps`` the fewest transfers of a chain that ends then.
    """
    span = days * DAY
    ensure_checkpoint_dir(b.spark)
    sent = sent_transfers(b).withColumn("at", F.unix_micros(F.col("sent_at").cast("timestamp"))).checkpoint()
    ends = sent.select(F.explode(F.array("src", "dst")).alias("client"))
    rank = ends.groupBy("client").agg(F.count(F.lit(1)).alias("n")).select("client", F.struct("n", "client").alias("rank"))
    edges = (
        sent.select("src", "dst", "at").distinct()
        .join(rank.toDF("src", "src_rank"), "src")
        .join(rank.toDF("dst", "dst_rank"), "dst")
        .select("src", "dst", "at", (F.col("dst_rank") > F.col("src_rank")).alias("up"))
        .checkpoint()
    )
    backwards = _reversed(edges)
    seen_back = _two_steps(backwards, span).select(
        F.col("dst").alias("src"), "mid", F.col("src").alias("dst"), (-F.col("arrive")).alias("depart"), (-F.col("depart")).alias("arrive")
    )
    double = _two_steps(edges, span).select("src", "mid", "dst", "depart", "arrive").unionByName(seen_back)
    double = double.filter(F.col("arrive") - F.col("depart") <= span).distinct().checkpoint()

    single = edges.select("src", F.col("dst").alias("mid"), "dst", F.col("at").alias("depart"), F.col("at").alias("arrive"))
    legs = single.withColumn("n", F.lit(1)).unionByName(double.withColumn("n", F.lit(2)))
    ways_back = legs.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("depart").alias("time"), F.struct("arrive", "n").alias("value")
    )
    met = first_after(legs, "arrive", ways_back, ["src", "dst"], "back", span).select(
        "src", F.col("mid").alias("dst"), "depart", F.col("back.arrive").alias("end"), (F.col("n") + F.col("back.n")).alias("steps")
    )
    double_back = double.select(
        F.col("dst").alias("src"), F.col("src").alias("dst"), (-F.col("arrive")).alias("depart"), (-F.col("depart")).alias("arrive")
    )
    around = _around(edges, double, span).select("src", "dst", "depart", "end").unionByName(
        _around(backwards, double_back, span).select(
            "src", F.col("last").alias("dst"), (-F.col("end")).alias("depart"), (-F.col("depart")).alias("end")
        )
    )
    chains = met.unionByName(around.withColumn("steps", F.lit(4))).filter(F.col("end") - F.col("depart") <= span)

    # A transfer can start every chain that leaves for the same client at its own time or later.
    answers = chains.select("src", "dst", F.col("depart").alias("time"), F.struct("end", "steps").alias("value"))
    best = first_after(sent.withColumn("before", F.col("at") - 1), "before", answers, ["src", "dst"], "best", span)
    return best.filter(F.col("best.end") - F.col("at") <= span).select(
        "transfer_id",
        "transaction_id",
        F.col("src").alias("sender_id"),
        "amount",
        "sent_at",
        F.timestamp_micros("best.end").cast("timestamp_ntz").alias("returned_at"),
        F.col("best.steps").alias("steps"),
    )
