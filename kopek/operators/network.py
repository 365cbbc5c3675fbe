"""The payment network: accounts, linked by the money that went from one to the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.common import BROADCAST_MAX_ROWS, dedupe_transactions
from kopek.schemas import MONEY_SUM
from kopek.session import checkpoint_dir


def _links(tx: DataFrame, *totals) -> DataFrame:
    """One row per (source, target) of two different accounts, with its totals."""
    return (tx.where(F.col("from_account_id") != F.col("to_account_id"))
            .groupBy(F.col("from_account_id").alias("source"),
                     F.col("to_account_id").alias("target"))
            .agg(*totals))


def _accounts(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("source", "target")).alias("account_id"))


def money_loops(valued_tx: DataFrame) -> DataFrame:
    """Three accounts that pay each other in a circle, and the roubles that can have gone round.

    ``valued_tx`` has distinct transactions with ``amount_rub``.  Only positive
    amounts count.  Each loop is listed once, from its smallest account id; the
    opposite direction is a loop of its own.  ``loop_rub`` is the smallest of the
    three links' sums, ``tx_count`` the number of transactions on them.

    A loop is looked for at its account with the fewest links alone, from a
    link that leaves it and one that enters it.  With m links in all, no
    account has more than about sqrt(2m) partners with as many links as itself,
    so an account that trades with everyone adds few candidates.
    """
    checkpoint_dir(valued_tx.sparkSession)
    links = _links(valued_tx.where(F.col("amount") > 0), F.count(F.lit(1)).alias("n"),
                   F.sum("amount_rub").alias("rub")).checkpoint()
    # Stored, so that joins may split the links of a busy account.
    degrees = _accounts(links).groupBy("account_id").agg(F.count(F.lit(1)).alias("d")).checkpoint()
    ranked = links
    for end in ("source", "target"):
        ranked = ranked.join(degrees.select(F.col("account_id").alias(end),
                                            F.col("d").alias(f"{end}_d")), end)
    rises = F.struct("source_d", "source") < F.struct("target_d", "target")
    ranked = ranked.select("source", "target", "n", "rub", rises.alias("rises")).checkpoint()
    leaving = ranked.where("rises").select(F.col("source").alias("x"), F.col("target").alias("y"),
                                           F.col("n").alias("n1"), F.col("rub").alias("rub1"))
    entering = ranked.where("not rises").select(
        F.col("target").alias("x"), F.col("source").alias("z"), F.col("n").alias("n3"),
        F.col("rub").alias("rub3"))
    closing = links.select(F.col("source").alias("y"), F.col("target").alias("z"), "n", "rub")
    x, y, z = F.col("x"), F.col("y"), F.col("z")
    first = F.least(x, y, z)
    turned = (F.when(first == x, F.struct(x.alias("a"), y.alias("b"), z.alias("c")))
              .when(first == y, F.struct(y.alias("a"), z.alias("b"), x.alias("c")))
              .otherwise(F.struct(z.alias("a"), x.alias("b"), y.alias("c"))))
    return (leaving.join(entering, "x").where(y != z).join(closing, ["y", "z"])
            .withColumn("loop", turned)
            .select(F.col("loop.a").alias("account_a"), F.col("loop.b").alias("account_b"),
                    F.col("loop.c").alias("account_c"),
                    (F.col("n1") + F.col("n") + F.col("n3")).alias("tx_count"),
                    F.least("rub1", "rub", "rub3").cast(MONEY_SUM).alias("loop_rub")))


def account_influence(tx: DataFrame, damping: float = 0.85, error: float = 0.01,
                      max_rounds: int = 500) -> DataFrame:
    """Each account's share of influence: accounts paid by influential accounts are influential.

    An account hands ``damping`` of its influence on along its outgoing links,
    one per transaction; the rest, and all of an account without such links,
    goes to everyone alike.  Whatever everyone gets alike only scales the result,
    so each account starts with 1, what is handed on is added up round by round,
    and the sum is scaled to 1 at the end.

    Between two rounds, what an account gets grows or shrinks by some factor.  From
    then on all factors stay between the smallest and the largest one found,
    so they bound the sum of everything that is still to come.  Rounds end when
    that is known to a quarter of ``error``, relative to the value, for every account,
    and the middle of the bounds is added.  They also end when all of it, at most
    about damping / (1 - damping) of the last addition, is below that.

    The links stay dealt out by source from round to round; only accounts and
    what they are handed are shuffled.
    """
    spark = tx.sparkSession
    checkpoint_dir(spark)
    links = _links(dedupe_transactions(tx, ["from_account_id", "to_account_id"]),
                   F.count(F.lit(1)).alias("n")).checkpoint()
    sent = links.groupBy("source").agg(F.sum("n").alias("sent")).checkpoint()
    shares = (links.join(sent, "source")
              .select("source", "target", (F.lit(damping) * F.col("n") / F.col("sent")).alias("share"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "source").persist())
    state = (_accounts(links).distinct()
             .select("account_id", F.lit(1.0).alias("weight"), F.lit(0.0).alias("before"),
                     F.lit(1.0).alias("added"))
             .checkpoint())
    small = state.count() <= BROADCAST_MAX_ROWS
    factor = F.when(F.col("before") > 0, F.col("added") / F.col("before"))
    try:
        for _ in range(max_rounds):
            giving = state.where(F.col("added") > 0).select(F.col("account_id").alias("source"), "added")
            handed = (shares.join(F.broadcast(giving) if small else giving.hint("shuffle_hash"), "source")
                      .select(F.col("target").alias("account_id"), F.lit(0.0).alias("weight"),
                              F.lit(0.0).alias("before"),
                              (F.col("share") * F.col("added")).alias("added")))
            state = (state.select("account_id", "weight", F.col("added").alias("before"),
                                  F.lit(0.0).alias("added")).unionByName(handed)
                     .groupBy("account_id").agg(*[F.sum(c).alias(c) for c in ("weight", "before", "added")])
                     .withColumn("weight", F.col("weight") + F.col("added")).checkpoint())
            now = state.agg(F.max(F.col("added") / F.col("weight")).alias("largest"),
                            F.min(factor).alias("low"), F.max(factor).alias("high"),
                            F.sum("weight").alias("weight"), F.sum("added").alias("added")).first()
            largest, rest = now["largest"] or 0, None
            if largest * damping / (1 - damping) <= error / 4:
                rest = 0.0
            elif now["high"] < 1:
                least, most = (f / (1 - f) for f in (now["low"], now["high"]))
                if largest * (most - least) / 2 <= error / 4:
                    rest = (least + most) / 2
            if rest is not None:
                total = (now["weight"] or 0) + rest * (now["added"] or 0)
                return state.select("account_id", ((F.col("weight") + rest * F.col("added"))
                                                   / F.lit(total)).alias("influence"))
    finally:
        shares.unpersist()
    raise RuntimeError(f"influence did not settle within {max_rounds} rounds")
