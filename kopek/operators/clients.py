"""One record per client where the register holds several."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek.functions.money import name_key
from kopek.operators.common import bounded_broadcast, left_join_nullable

_DETAILS = ["full_name", "email", "gender", "birth_date", "registration_date"]


def merge_duplicate_clients(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Merge clients whose emails are equal but for case and outer white space.

    The merged client has the smallest ``client_id``, and each detail comes
    from the first record, by id, that has one.  ``merged_ids`` lists all its
    former ids and ``accounts`` counts the accounts that they own.  Clients
    without a usable email stay alone.

    Accounts are counted per owner before they meet the register, so one
    shuffled aggregate does the merging.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    owned = accounts.groupBy(F.col("client_id").alias("_owner")).agg(F.count("*").alias("_owned"))
    known = F.when(email != "", email)
    return (holders.join(owned, F.col("client_id") == F.col("_owner"), "left")
            .groupBy(known.alias("_email"), F.when(known.isNull(), F.col("client_id")).alias("_id"))
            .agg(F.min("client_id").alias("client_id"),
                 *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("client_id"))).alias(c)
                   for c in _DETAILS],
                 F.array_sort(F.collect_set("client_id")).alias("merged_ids"),
                 F.coalesce(F.sum("_owned"), F.lit(0)).alias("accounts"))
            .drop("_email", "_id"))


def reassign_accounts(accounts: DataFrame, merged: DataFrame) -> DataFrame:
    """``accounts`` with former owners replaced by the client they were merged into.

    Accounts without an owner, or with an unknown one, keep what they have.
    """
    moved = (merged.select(F.col("client_id").alias("_new"), F.explode("merged_ids").alias("_old"))
             .where(F.col("_new") != F.col("_old")))
    return (left_join_nullable(accounts, bounded_broadcast(moved), "client_id", "_old")
            .withColumn("client_id", F.coalesce("_new", "client_id"))
            .select(*accounts.columns))


def likely_duplicates(holders: DataFrame, max_distance: int = 2, max_days: int = 1) -> DataFrame:
    """Pairs of clients with nearly the same name and birth date.

    Names are compared without regard to case, spacing and Unicode form, and may
    differ by ``max_distance`` inserted, deleted or replaced characters; birth
    dates by ``max_days``.  Clients without a birth date pair with nobody.

    Of a name cut into ``max_distance + 1`` parts, one at least is whole in every
    such neighbour, at nearly the same place.  So only clients with a part, the
    name's length and a birth date in common are compared, however many share the date.
    """
    known = (holders.where(F.col("birth_date").isNotNull())
             .select("client_id", "birth_date", name_key(F.col("full_name")).alias("name"))
             .withColumn("size", F.length("name")))
    parts = max_distance + 1

    def part(size: Column, i: int) -> tuple[Column, Column]:
        """Start and length of part ``i`` of a name; the last parts take what is left over."""
        short, more = F.floor(size / parts).cast("int"), size % parts
        longer = F.greatest(more - (parts - i), F.lit(0))
        return short * i + longer, short + (more >= parts - i).cast("int")

    own = [F.struct(F.lit(i).alias("part"), F.col("name").substr(start + 1, length).alias("said"))
           for i in range(parts) for start, length in [part(F.col("size"), i)]]
    days = [F.date_add("birth_date", n) for n in range(-max_days, max_days + 1)]
    shorter = (known.select(
        F.col("client_id").alias("_id"), F.col("name").alias("_name"), F.col("size").alias("_size"),
        F.col("birth_date").alias("_born"), F.explode(F.array(*days)).alias("birth_date"),
        F.array(*own).alias("own"))
        .select("*", F.inline("own").alias("part", "said")).drop("own"))
    sought = []
    for less in range(parts):
        for i in range(parts):
            size = F.col("size") - less
            start, length = part(size, i)
            for shift in range(-((max_distance - less) // 2), (max_distance + less) // 2 + 1):
                begin = start + shift
                inside = (size >= 0) & (begin >= 0) & (begin + length <= F.col("size"))
                sought.append(F.when(inside, F.struct(
                    size.alias("_size"), F.lit(i).alias("part"),
                    F.col("name").substr(begin + 1, length).alias("said"))))
    longer = (known.withColumn("sought", F.array_distinct(F.array_compact(F.array(*sought))))
              .select("client_id", "name", "birth_date", F.col("birth_date").alias("born"),
                      F.inline("sought").alias("_size", "part", "said")))
    distance = F.levenshtein("name", "_name", max_distance)
    return (longer.join(shorter, ["birth_date", "_size", "part", "said"])
            .where(F.col("client_id") != F.col("_id"))
            .select(F.least("client_id", "_id").alias("client_a"),
                    F.greatest("client_id", "_id").alias("client_b"),
                    distance.alias("name_distance"),
                    F.abs(F.date_diff("born", "_born")).alias("days_apart"))
            .where(F.col("name_distance") >= 0).distinct())
