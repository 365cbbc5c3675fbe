"""Account graphs: connected components and transfer reach.

Accounts are vertices and transactions between two different accounts are
edges.  Both jobs iterate joins over DataFrames; the edge list never leaves
the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kopek.operators.common import bounded_broadcast
from kopek.session import checkpoint_dir


def undirected_edges(tx: DataFrame) -> DataFrame:
    """(a, b) pairs with a < b for transactions between two different accounts."""
    both = tx.where(F.col("from_account_id").isNotNull() & F.col("to_account_id").isNotNull()
                    & (F.col("from_account_id") != F.col("to_account_id")))
    return (both.select(F.least("from_account_id", "to_account_id").alias("a"),
                        F.greatest("from_account_id", "to_account_id").alias("b")))


def _with_smallest(pairs: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach to each (u, v) pair the smallest vertex m found for u.

    The centre of a star meets all its neighbours here.  ``smallest`` is a stored
    table, not an aggregate still to run, so both sides are plain shuffles and
    adaptive execution splits the pairs of a large centre by their size.  Only
    ``smallest``, with one row for each u, is held in memory: a sort would hold
    the pairs of a centre that is not large enough to be split.
    """
    return pairs.join(smallest.hint("shuffle_hash"), "u")


def _distinct_edges(pairs: DataFrame) -> DataFrame:
    """The pairs as distinct edges (a, b), a < b.

    They are dealt out before they are compared: at a large centre all are
    different, and comparing them there would hold them all in one task.
    """
    return (pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where(F.col("a") != F.col("b")).repartition("a", "b").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    larger = _with_smallest(both, smallest).where(F.col("v") > F.col("u"))
    return _distinct_edges(larger.select(F.col("v").alias("x"), F.col("m").alias("y"))).checkpoint()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))   # v < u
    smallest = down.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = _with_smallest(down, smallest)
    pairs = (linked.select(F.col("v").alias("x"), F.col("m").alias("y"))
             .unionByName(smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))))
    return _distinct_edges(pairs)


def _signature(edges: DataFrame) -> tuple:
    """(row count, sum of row hashes) of an edge set, from one scan."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2147483647))).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Each vertex of the edges (a, b) with the smallest vertex of its component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the
    edge set stops changing; it then forms one star per component around its
    smallest vertex.  The number of rounds grows with the logarithm of the
    component size rather than its diameter.  Each round's edges are
    checkpointed to the shared checkpoint folder to keep lineage short.
    Returns (vertex, component); loops and repeated edges are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = (edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .where(F.col("a") != F.col("b")).distinct().checkpoint(eager=True))
    vertices = edges.select(F.col("a").alias("vertex")).unionByName(
        edges.select(F.col("b").alias("vertex"))).distinct()
    signature = _signature(edges)
    for _ in range(max_rounds):
        stepped = _small_star(_large_star(edges)).checkpoint(eager=True)
        stepped_signature = _signature(stepped)
        # A different (count, hash sum) proves the edges changed, from one
        # scan without a shuffle.  Equal signatures are confirmed exactly:
        # both sets are distinct, so equal sizes and no new edge mean equal.
        changed = (stepped_signature != signature
                   or stepped.join(edges, ["a", "b"], "left_anti").limit(1).count() > 0)
        edges, signature = stepped, stepped_signature
        if not changed:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    roots = edges.groupBy(F.col("b").alias("vertex")).agg(F.min("a").alias("root"))
    return (vertices.join(roots, "vertex", "left")
            .select("vertex", F.coalesce("root", "vertex").alias("component")))


def account_components(tx: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Each linked account with the smallest account id of its connected component."""
    found = connected_components(undirected_edges(tx), max_rounds)
    return found.select(F.col("vertex").alias("account_id"),
                        F.col("component").alias("component_id"))


def transfer_reach(tx: DataFrame, start: int = 2, max_hops: int = 3,
                   tx_type: str = "transfer") -> DataFrame:
    """Accounts reachable from ``start`` over 1..max_hops transfer edges, with the fewest hops.

    A breadth-first search: each hop joins the current frontier to the edge
    list and drops accounts already reached.  The frontier is broadcast when
    its size check passes and shuffled otherwise.
    """
    spark = tx.sparkSession
    checkpoint_dir(spark)
    # The distinct edges are read once per hop; storing them once avoids
    # rescanning the transactions each time.
    edges = (tx.where((F.col("tx_type") == F.lit(tx_type)) & F.col("from_account_id").isNotNull()
                      & F.col("to_account_id").isNotNull())
             .select(F.col("from_account_id").alias("src"), F.col("to_account_id").alias("dst"))
             .distinct().checkpoint(eager=True))
    reached = spark.createDataFrame([(start, 0)], "account_id bigint, hops int")
    frontier = reached.select(F.col("account_id").alias("src"))
    for hop in range(1, max_hops + 1):
        step = (edges.join(bounded_broadcast(frontier), "src")
                .select(F.col("dst").alias("account_id")).distinct()
                .join(reached.select("account_id"), "account_id", "left_anti"))
        step = step.withColumn("hops", F.lit(hop)).checkpoint(eager=True)
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step)
        frontier = step.select(F.col("account_id").alias("src"))
    return reached.where(F.col("hops") > 0)
