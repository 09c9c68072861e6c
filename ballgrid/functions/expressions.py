"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays on the JVM and
inside whole-stage code generation where Spark allows it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 * sqrt(2) in IEEE doubles; a grid cell of side D / (2 * sqrt(2)) has a
# diagonal of D / 2.
TWO_SQRT_TWO = 2.0 * math.sqrt(2.0)

# 2 ** 52: 13 hex digits of a digest give a 52-bit integer, so dividing by this
# maps it into [0, 1) exactly.
TWO_POW_52 = float(2**52)

# ASCII white space trimmed around items and lines: space, tab, CR and LF.
EDGE_SPACE = " \t\r\n"

# A decimal number as accepted in point files: optional sign, digits with an
# optional fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer-like item after trimming: optional sign, then ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def euclid_xy(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """sqrt(dx * dx + dy * dy) in doubles: the one distance formula used for 2-D points."""
    dx = ax - bx
    dy = ay - by
    return F.sqrt(dx * dx + dy * dy)


def euclid_array(a: Column, b: Column) -> Column:
    """Distance over all coordinates, summed left to right, then the square root.

    Summing in coordinate order keeps the result bit-identical to the 2-D form
    and to the vectorised kernel used for small traversal groups.
    """
    sq = F.zip_with(a, b, lambda u, v: (u - v) * (u - v))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def cell_side(d: Column) -> Column:
    """Grid cell side for ball radius d."""
    return d / F.lit(TWO_SQRT_TWO)


def _digest(salt: Column, tag: str, t: Column) -> Column:
    return F.md5(F.concat(salt.cast("string"), F.lit(f":{tag}:"), t.cast("string")))


def draw(salt: Column, tag: str, t: Column) -> Column:
    """Repeatable uniform draw in [0, 1).

    The first 13 hex digits of md5('<salt>:<tag>:<t>') read as an integer and
    divided by 2**52. It depends only on the salt, the tag and the position,
    never on partitioning or batch boundaries.
    """
    digits = F.substring(_digest(salt, tag, t), 1, 13)
    return F.conv(digits, 16, 10).cast("long").cast("double") / F.lit(TWO_POW_52)


def draw_limit(share: Column) -> Column:
    """``share`` (0 or more) in the form that :func:`drawn_within` compares with, for many draws against one share."""
    digits = F.lower(F.lpad(F.hex(F.floor(share * F.lit(TWO_POW_52))), 13, "0"))
    return F.when(share >= 1, F.lit("g")).otherwise(F.concat(digits, F.lit("g")))  # g follows every digit


def drawn_within(salt: Column, tag: str, t: Column, limit: Column) -> Column:
    """Whether ``draw(salt, tag, t)`` is at most the share of ``limit``. The digest is compared as text, so no number is made of it."""
    return _digest(salt, tag, t) <= limit


def trim_edge_space(c: Column) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF (nothing else)."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def integer_value(item: Column) -> Column:
    """The integer an item stands for, or null when it is not integer-like.

    Integer-like: after trimming ASCII space, tab, CR and LF, an optional sign
    and ASCII digits within the signed 64-bit range.
    """
    trimmed = trim_edge_space(item)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("long"))


def numeric_order(item: Column) -> list[Column]:
    """Sort keys for the numeric item order.

    Integer-like items first by value, ties by the exact string; every other
    item after them in code-point order (UTF-8 byte order is code-point order).
    """
    value = integer_value(item)
    return [value.isNull().asc(), value.asc(), item.asc()]
