"""Numeric helpers.

``round_binary`` rounds a double the way Python's ``round(x, n)`` does: by the
exact binary value of ``x``, with exact ties going to even. Spark's ``round``
and ``bround`` round the decimal text instead, so ``round(2.675, 2)`` gives 2.68
there but 2.67 here. The rule is built from double arithmetic only, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

# Veltkamp splitting constant 2^27 + 1: splits a double into two halves whose
# products with a short factor are exact.
_SPLITTER = 134217729.0
# From 2^49 upwards a double's spacing is 1/8 or coarser, so it already is the
# nearest double to its own two-decimal rounding.
_EXACT_ABOVE = float(2 ** 49)
# From 2^52 upwards the scaled product has no fraction bits left. The fraction of
# such a number has so few bits that it is scaled exactly on its own instead.
_PRODUCT_LIMIT = float(2 ** 52)


def round_binary(x: Column, digits: int = 2) -> Column:
    """Round ``x`` to ``digits`` decimals by its exact binary value, ties to even.

    ``p = x * 10^digits`` is rounded; ``err`` is the exact rounding error of
    that product (Dekker's two-product with an exactly split factor). When
    ``p`` lands exactly on a half, the sign of ``err`` tells on which side the
    exact product lies; otherwise ``rint`` (half to even) is exact.
    NaN, infinities and nulls pass through unchanged.
    """
    if not 0 <= digits <= 7:
        raise ValueError("digits must be between 0 and 7")
    scale = F.lit(float(10 ** digits))
    p = x * scale
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * scale - p) + lo * scale
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), fl + F.lit(1.0))
        .when(tie & (err < 0), fl)
        .otherwise(F.rint(p))
    )
    return (
        F.when(x.isNull() | F.isnan(x) | (F.abs(x) >= F.lit(_EXACT_ABOVE)), x)
        .when(F.abs(p) >= F.lit(_PRODUCT_LIMIT),
              F.floor(x) + F.rint((x - F.floor(x)) * scale) / scale)
        .otherwise(rounded / scale)
    )


def _shortest_scientific(x: Column) -> Column:
    """Shortest ``%e`` text that reads back as ``x``: 1 to 17 significant
    digits are tried in order and the first that round-trips is kept
    (``coalesce`` stops at the first hit, so short values stay cheap)."""
    candidates = []
    for digits in range(1, 18):
        text = F.format_string(f"%.{digits - 1}e", x)
        candidates.append(F.when(text.try_cast("double") == x, text))
    return F.coalesce(*candidates)


def _python_layout(x: Column, sci: Column) -> Column:
    """Lay out shortest ``%e`` text ``sci`` of ``x`` as Python's ``repr`` does."""
    negative = sci.startswith("-")
    body = F.when(negative, sci.substr(F.lit(2), F.length(sci))).otherwise(sci)
    mantissa = F.substring_index(body, "e", 1)
    exp = F.substring_index(body, "e", -1).cast("int")
    digits = F.translate(mantissa, ".", "")
    n = F.length(digits)
    fixed = (
        F.when(exp >= n - 1, F.concat(digits, F.repeat(F.lit("0"), exp - n + 1), F.lit(".0")))
        .when(exp >= 0, F.concat(digits.substr(F.lit(1), exp + 1), F.lit("."), digits.substr(exp + 2, n)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
    )
    exp_digits = F.abs(exp).cast("string")
    scientific = F.concat(
        digits.substr(F.lit(1), F.lit(1)),
        F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), n))).otherwise(F.lit("")),
        F.lit("e"), F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
    )
    laid_out = F.concat(
        F.when(negative, F.lit("-")).otherwise(F.lit("")),
        F.when((exp >= -4) & (exp < 16), fixed).otherwise(scientific),
    )
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == F.lit(math.inf), F.lit("inf"))
        .when(x == F.lit(-math.inf), F.lit("-inf"))
        .otherwise(laid_out)
    )


def with_python_float_text(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add text columns rendering doubles as Python's ``repr`` writes them.

    ``columns`` maps a double column to the name of its text column, e.g.
    ``101.0``, ``206.02``, ``nan``, ``inf``, ``1e+16``, ``1.5e-05``: plain
    notation for decimal exponents -4 to 15 (with at least one fraction
    digit), scientific otherwise. Java's ``Double.toString`` is not always the
    shortest form, so the digits come from the shortest round-tripping ``%e``
    text, computed once per value in its own projection and then laid out.
    Null stays null. Everything runs in the JVM.
    """
    staged = df.select("*", *[_shortest_scientific(F.col(src)).alias(f"_sci_{out}")
                              for src, out in columns.items()])
    return staged.select(
        *df.columns,
        *[_python_layout(F.col(src), F.col(f"_sci_{out}")).alias(out) for src, out in columns.items()],
    )


def python_text(x: Column, kind: str) -> Column:
    """A value as a Python f-string writes it, null as ``None``.

    ``kind`` is ``"int"`` or ``"str"``; doubles go through
    :func:`with_python_float_text` first and are passed here as ``"str"``.
    """
    if kind == "int":
        text = x.cast("string")
    elif kind == "str":
        text = x
    else:
        raise ValueError(f"unknown kind {kind!r}")
    return F.coalesce(text, F.lit("None"))


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf))
