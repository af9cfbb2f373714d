"""Which side of a join may be collected: small lookup tables, always behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that may be broadcast.
MAX_DIMENSION_ROWS = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS, what: str = "lookup table") -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows; otherwise ``df`` as is.

    The count runs over the (small, fixed-size) dimension only.  Beyond the bound the join is
    left to the planner, which shuffles both sides instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that is always shuffled, for tables that grow with the input.

    Columns of ids compress so well in files that the planner takes millions of rows for a small
    table, and would gather them at the driver.
    """
    return df.hint("merge")
