"""Column expressions for words that several operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopek.operators.common import bounded_broadcast

#: What separates words that consist of ASCII digits, ASCII letters and any non-ASCII characters.
BETWEEN_ALNUM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A word in the plain sense: everything between ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is.

    For pure ASCII text ``lower`` does just that and is much faster than
    ``translate``.
    """
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                   "abcdefghijklmnopqrstuvwxyz")))


def alnum_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; none for NULL."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_ALNUM), "")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def without_rows(documents: DataFrame, found: DataFrame, id_col: str, text_col: str,
                 how: str = "left_anti") -> DataFrame:
    """``documents`` without the rows whose id and text are in ``found``; columns unchanged.

    With ``how="left_semi"``, those rows alone.

    ``found`` has ``doc_id`` and ``text_hash`` (``xxhash64`` of the text) and is
    computed already.  While it is small it is broadcast and no text moves.
    """
    text_hash = unused_name(documents, "text_hash")
    return (documents.withColumn(text_hash, F.xxhash64(text_col)).alias("d")
            .join(bounded_broadcast(found).alias("found"),
                  F.col(f"d.{id_col}").eqNullSafe(F.col("found.doc_id"))
                  & (F.col(f"d.{text_hash}") == F.col("found.text_hash")), how)
            .drop(text_hash))
