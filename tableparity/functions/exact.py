"""Exact decimal arithmetic on aggregated integers.

Spark's decimal division lowers the result scale to 6 once operands are wide, and going through
double loses digits above 2^53. Profile ratios and means must be exact to 10 places with halves
rounded away from zero, so they are computed here from integral numerators and denominators with
integer comparisons only. They run on one row per profiled column, after the heavy aggregation,
so their cost does not grow with the data. Each intermediate is its own projected column so that
the generated code stays small; expressions are Spark SQL text (arguments too).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableparity.functions.values import dec_sql

# The largest power needed: from 38 places down to the 10 of a stored measure.
MAX_POWER = 28


def pow10_sql(scale: int | str) -> str:
    """10**scale as decimal(38,0), for a literal or a per-row expression from 0 to 28."""
    if isinstance(scale, int):
        return dec_sql(10**scale)
    powers = ", ".join(dec_sql(10**i) for i in range(MAX_POWER + 1))
    return f"element_at(array({powers}), ({scale}) + 1)"


def digits_sql(r: str, width: int | str) -> str:
    """Digits of |r| (an integral decimal) left-padded with zeros to at least `width` characters."""
    digits = f"CAST(CAST(abs({r}) AS DECIMAL(38,0)) AS STRING)"
    return f"lpad({digits}, greatest(length({digits}), {width}), '0')"


def point_text_sql(r: str, scale: int | str) -> str:
    """Text of the integer `r` divided by 10**scale, with all `scale` fractional digits."""
    d = digits_sql(r, f"({scale}) + 1")
    sign = f"CASE WHEN {r} < 0 THEN '-' ELSE '' END"
    pointed = f"concat(substr({d}, 1, length({d}) - ({scale})), '.', substr({d}, length({d}) - ({scale}) + 1, {scale}))"
    return f"concat({sign}, CASE WHEN ({scale}) = 0 THEN {d} ELSE {pointed} END)"


def plain_number_text_sql(unscaled: str, scale: int | str) -> str:
    """Text of unscaled / 10**scale as plain digits with no trailing fractional zeros ('0.5', '12')."""
    whole = f"CAST(CAST({unscaled} AS DECIMAL(38,0)) AS STRING)"
    if isinstance(scale, int) and scale == 0:
        return whole
    stripped = f"regexp_replace({point_text_sql(unscaled, scale)}, '[.]?0*$', '')"
    return f"CASE WHEN ({scale}) = 0 THEN {whole} ELSE {stripped} END"


def plain_number_text(unscaled: str, scale: int | str) -> Column:
    return F.expr(plain_number_text_sql(unscaled, scale))


def _steps_sql(a: str, d: str) -> str:
    """floor(a / (2d)) for -6d <= a < 6d, by comparison (d > 0)."""
    return (
        f"CASE WHEN {a} >= {d} * {dec_sql(4)} THEN {dec_sql(2)} WHEN {a} >= {d} * {dec_sql(2)} THEN {dec_sql(1)} "
        f"WHEN {a} >= {dec_sql(0)} THEN {dec_sql(0)} WHEN {a} >= -({d} * {dec_sql(2)}) THEN {dec_sql(-1)} "
        f"WHEN {a} >= -({d} * {dec_sql(4)}) THEN {dec_sql(-2)} ELSE {dec_sql(-3)} END"
    )


def unscaled_ratio(unscaled: str, count: str, scale: int | str, places: int | str) -> tuple[str, str, int | str, str]:
    """The ratio unscaled / 10**scale / count to `places` places, for `add_exact_ratios`.

    Powers of ten are cancelled first, so that wide numbers do not overflow on the way.
    """
    down, up = f"greatest(({scale}) - ({places}), 0)", f"greatest(({places}) - ({scale}), 0)"
    return unscaled, f"try_multiply(CAST({count} AS DECIMAL(38,0)), {pow10_sql(down)})", places, up


def add_exact_ratios(df: DataFrame, ratios: dict[str, tuple]) -> DataFrame:
    """Add one decimal(38,10) column per entry `name: (num, den, scale)` or `(num, den, scale, power)`.

    Each is num / den rounded half away from zero to `scale` places (0..10, a literal or a
    per-row expression), exactly; all are SQL expressions. With `power`, `num` is already the numerator times
    10**(scale - power). `num` and `den` are integral; the result is NULL where `den`
    is NULL, zero or negative, or where it does not fit.
    """
    if not ratios:
        return df
    names = list(ratios)
    pre = [f"__xr{i}_" for i in range(len(names))]
    first = []
    for p, name in zip(pre, names):
        num, den, scale, *power = ratios[name]
        first.append(f"try_multiply(CAST({num} AS DECIMAL(38,0)), {pow10_sql(power[0] if power else scale)}) AS {p}t")
        first.append(f"CASE WHEN ({den}) > 0 THEN CAST({den} AS DECIMAL(38,0)) END AS {p}d")
    staged = df.selectExpr("*", *first)
    # Spark's decimal division has room for 32 digits before the point, so the numerator is divided in two
    # parts, the last nine digits apart. The quotient is close; it may be off by one.
    digits = "lpad(CAST(abs({p}t) AS STRING), 38, '0')"
    part = "CAST(concat(CASE WHEN {p}t < 0 THEN '-' ELSE '' END, substr(" + digits + ", {cut})) AS DECIMAL(38,0)) AS {p}{name}"
    staged = staged.selectExpr("*", *[part.format(p=p, cut=cut, name=name) for p in pre for name, cut in (("h", "1, 29"), ("l", "30, 9"))])
    staged = staged.selectExpr("*", *[f"CAST(try_divide({p}h, {p}d) AS DECIMAL(38,0)) AS {p}g" for p in pre])
    billion = dec_sql(10**9)
    staged = staged.selectExpr("*", *[
        f"{p}g * {billion} + CAST(try_divide(({p}h - {p}g * {p}d) * {billion} + {p}l, {p}d) AS DECIMAL(38,0)) AS {p}q" for p in pre])
    staged = staged.selectExpr("*", *[f"{p}t - {p}q * {p}d AS {p}m" for p in pre])
    staged = staged.selectExpr("*", *[e for p in pre for e in (
        f"{p}m * {dec_sql(2)} + {p}d AS {p}up", f"{p}d - {p}m * {dec_sql(2)} AS {p}dn")])
    staged = staged.selectExpr("*", *[
        f"CASE WHEN {p}t >= {dec_sql(0)} THEN {p}q + {_steps_sql(p + 'up', p + 'd')} "
        f"ELSE {p}q - {_steps_sql(p + 'dn', p + 'd')} END AS {p}r" for p in pre])
    staged = staged.selectExpr("*", *[
        f"try_cast({point_text_sql(p + 'r', ratios[name][2])} AS DECIMAL(38,10)) AS `{name}`"
        for p, name in zip(pre, names)])
    return staged.drop(*[p + s for p in pre for s in ("t", "d", "h", "l", "g", "q", "m", "up", "dn", "r")])
