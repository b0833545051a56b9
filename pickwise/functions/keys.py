"""Order-free line-up keys.

A line-up is five champion ids. Sorted ascending and read as base-1000 digits, smallest
first, they form one 64-bit key: (19, 51, 91, 161, 267) is 19051091161267. Ids must lie in
1-999 so that each takes exactly three decimal digits; anything else has no key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAM_SIZE = 5
KEY_BASE = 1000
MIN_CHAMPION_ID = 1
MAX_CHAMPION_ID = 999


def is_champion_id(c: Column) -> Column:
    """True when ``c`` is a non-null id that fits a three-digit key slot."""
    return c.isNotNull() & c.between(MIN_CHAMPION_ID, MAX_CHAMPION_ID)


def team_key(ids: Column) -> Column:
    """Key of an id array that is already sorted ascending; null unless five valid ids.

    The fold sits inside the ``when`` so that an over-long or out-of-range array never
    reaches the multiplication (which would overflow under ANSI mode).
    """
    ok = (F.size(ids) == TEAM_SIZE) & F.forall(ids, is_champion_id)
    fold = F.aggregate(ids, F.lit(0).cast("bigint"), lambda acc, x: acc * KEY_BASE + x)
    return F.when(ok, fold)


def team_key_digits(key: Column) -> Column:
    """The five ids of a key, most significant first (which is ascending id order).

    Keys stay below 10**15 < 2**53, so the double quotient of a key and a power of 1000
    is never closer to the next integer than its rounding error: the floor is exact.
    """
    scales = F.array(*[F.lit(KEY_BASE**p).cast("bigint") for p in range(TEAM_SIZE - 1, -1, -1)])
    return F.transform(scales, lambda d: F.pmod(F.floor(key / d).cast("bigint"), F.lit(KEY_BASE)))
