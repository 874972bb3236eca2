"""Portable, seeded pseudo-random draws.

A draw is the first 32 bits of the MD5 digest of a colon-joined string
of the seed, an optional tag and the row's keys, read as an unsigned
integer.  The same string gives the same draw in any engine, on any
partitioning, so splits and generated data are reproducible and
independent of row order.  For example the string "42:1:18" draws
4123352198.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def _part(p) -> Column:
    if isinstance(p, Column):
        return p.cast("string")
    if isinstance(p, (int, str)):
        return F.lit(str(p))
    raise TypeError(f"unsupported draw key part: {p!r}")


def draw_string(*parts) -> Column:
    """The colon-joined key string: plain decimal ids, tags as given."""
    return F.concat_ws(":", *[_part(p) for p in parts])


def draw_u32(*parts) -> Column:
    """The 32-bit draw as a long in [0, 2^32)."""
    digest = F.md5(draw_string(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def draw_unit(*parts) -> Column:
    """The draw scaled to a double in [0, 1)."""
    return draw_u32(*parts).cast("double") / F.lit(TWO_POW_32)
