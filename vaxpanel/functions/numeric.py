"""Division, rounding and banding with the numeric semantics of the published metrics.

* Division follows IEEE rules (``x/0`` is a signed infinity, ``0/0`` missing),
  then a policy decides what an infinity becomes.
* Table values are rounded the way array libraries do it: scale by ``10**n``,
  round half to even, unscale.
* Published values are rounded like Python's ``round(x, 2)``: the exact binary
  value is rounded to two decimals, so 2.675 gives 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    c = _c(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def divide(a: Column | str, b: Column | str, on_infinity: str = "keep") -> Column:
    """``a / b`` without ANSI errors.

    ``on_infinity``: ``"keep"`` gives a signed infinity for ``x/0`` (x != 0),
    ``"null"`` gives NULL and ``"zero"`` gives 0.  ``0/0`` and a NULL operand
    give NULL; an infinite operand follows IEEE rules (``inf/inf`` is NULL).
    """
    a, b = _c(a).cast("double"), _c(b).cast("double")
    q = a / b
    if on_infinity == "keep":
        by_zero = F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF))
        quotient = null_if_nan(q)
    elif on_infinity == "null":
        by_zero = F.lit(None).cast("double")
        quotient = F.when(F.abs(q) < F.lit(INF), q)
    elif on_infinity == "zero":
        by_zero = F.when(a != 0, F.lit(0.0))
        quotient = F.when(F.abs(q) < F.lit(INF), q).when(F.abs(q) == F.lit(INF), F.lit(0.0))
    else:
        raise ValueError(f"unknown infinity policy {on_infinity!r}")
    return F.when(b == 0, by_zero).otherwise(quotient)


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even, unscale; infinities and NULL pass through.

    ``c`` stands in the result only once: a long expression that is repeated makes
    generated code too large for the JVM to compile.
    """
    scale = float(10 ** places)
    return F.rint(_c(c) * scale) / scale


def round_published(c: Column | str) -> Column:
    """Round to two decimals on the exact binary value (2.675 -> 2.67, 0.125 -> 0.12).

    ``format_number`` with a pattern rounds the exact binary value half to even;
    adding 0.0 clears the sign of a rounded negative zero.  Non-finite values
    pass through, NaN becomes NULL.
    """
    c = _c(c)
    rounded = F.call_function("format_number", c, F.lit("0.00")).cast("double") + F.lit(0.0)
    return (
        F.when(c.isNull() | F.isnan(c), F.lit(None).cast("double"))
        .when(F.abs(c) == F.lit(INF), c)
        .otherwise(rounded)
    )


def band(c: Column | str, upper_bounds: list[float], codes: list[int], above: int, missing: int = 0) -> Column:
    """Right-closed bands: NULL -> ``missing``; ``c <= upper_bounds[i]`` -> ``codes[i]`` (first match); else ``above``."""
    c = _c(c)
    out = F.when(c.isNull(), F.lit(missing))
    for ub, code in zip(upper_bounds, codes):
        out = out.when(c <= F.lit(ub), F.lit(code))
    return out.otherwise(F.lit(above)).cast("int")


def null_if_nan(c: Column | str) -> Column:
    c = _c(c)
    return F.nanvl(c, F.lit(None).cast("double"))
