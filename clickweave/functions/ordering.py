"""Event order: by time, ties broken by arrival sequence."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def follows(a_ts: Column, a_seq: Column, b_ts: Column, b_seq: Column) -> Column:
    """True when event b comes after event a; an event never follows itself."""
    return (b_ts > a_ts) | ((b_ts == a_ts) & (b_seq > a_seq))


def floor_div(a: Column, b) -> Column:
    """BIGINT division rounding toward minus infinity.

    The numerator is made an exact multiple of b first, so the quotient is
    exact for any |a| below 2**53 (epoch milliseconds stay far below that).
    """
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, b)) / b).cast("long")
