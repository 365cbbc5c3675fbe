"""Tables stored in tiles of two columns, so that a filter on either skips most files.

The values of both columns are cut into ranges of about equal row counts, and
every pair of ranges gets a folder of its own.  The folder names hold the
ranges' first and last values as partition columns (``<column>_from`` and
``<column>_to``), so a reader finds the tiles for a value while it plans, without
opening a file.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ranges per column at least, and rows that a tile of a large table should hold.
LEAST_RANGES, TILE_ROWS = 12, 5_000_000


def range_columns(columns: tuple[str, str]) -> list[str]:
    """The partition columns that tiles of ``columns`` add."""
    return [f"{column}_{end}" for column in columns for end in ("from", "to")]


def find_cuts(sample: DataFrame, columns: tuple[str, str]) -> dict[str, list[int]]:
    """Where to cut both whole-number columns, from approximate quantiles of all rows.

    The number of ranges grows with the square root of the rows.  A value that
    fills several ranges gets one.
    """
    ranges = max(LEAST_RANGES, math.ceil(math.sqrt(sample.count() / TILE_ROWS)))
    found = sample.approxQuantile(list(columns), [i / ranges for i in range(1, ranges)],
                                  0.1 / ranges)
    return {column: sorted({int(cut) for cut in cuts})
            for column, cuts in zip(columns, found, strict=True)}


def _pick(value: Column, cuts: list[int], results: list[int]) -> Column:
    """The result of the range that holds ``value``, by halving the cuts."""
    if not cuts:
        return F.lit(results[0]).cast("long")
    middle = len(cuts) // 2
    return (F.when(value < cuts[middle], _pick(value, cuts[:middle], results[:middle + 1]))
            .otherwise(_pick(value, cuts[middle + 1:], results[middle + 1:])))


def add_ranges(df: DataFrame, values: dict[str, Column], cuts: dict[str, list[int]]) -> DataFrame:
    """Add the partition columns; rows of a tile come together, those of a huge one in parts."""
    added = {}
    for column, value in values.items():
        ends = [-(1 << 63), *cuts[column], 1 << 63]
        ranges = [(low, high - 1) for low, high in pairwise(ends)]
        for i, end in enumerate(("from", "to")):
            added[f"{column}_{end}"] = _pick(value, cuts[column], [r[i] for r in ranges])
    return df.withColumns(added).hint("rebalance", *added)


def holds(column: str, value: int) -> Column:
    """Condition for the tiles that can hold ``value``."""
    return F.lit(value).between(F.col(f"{column}_from"), F.col(f"{column}_to"))
