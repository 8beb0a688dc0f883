"""Exact rounding and number text against Python's decimal arithmetic."""

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tableparity.functions.exact import add_exact_ratios, plain_number_text


def expected_ratio(num, den, scale):
    with localcontext() as ctx:
        ctx.prec = 80
        return (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_ratios_match_decimal(spark):
    rng = random.Random(7)
    cases = [(1, 3, 10), (2, 3, 10), (-2, 3, 10), (5, 10, 0), (-5, 10, 0), (15, 1000, 2), (-15, 1000, 2),
             (1, 8, 3), (10**20 + 7, 3, 10), (-(10**20) - 7, 7, 10), (0, 5, 10), (999999999999, 1000000000000, 10)]
    cases += [(rng.randint(-10**18, 10**18), rng.randint(1, 10**12), rng.randint(0, 10)) for _ in range(200)]
    df = spark.createDataFrame([(str(a), str(b), c) for a, b, c in cases], "a string, b string, s int")
    out = add_exact_ratios(df, {"r": ("CAST(a AS DECIMAL(38,0))", "CAST(b AS DECIMAL(38,0))", "s")})
    for row in out.collect():
        assert row.r == expected_ratio(int(row.a), int(row.b), row.s), row


def test_plain_number_text(spark):
    df = spark.createDataFrame([(1250, 2), (-50, 2), (1200, 2), (0, 2), (7, 0), (-1, 3), (5, 1)], "u long, s int")
    out = df.select(plain_number_text("CAST(u AS DECIMAL(38,0))", "s").alias("t")).collect()
    assert [r.t for r in out] == ["12.5", "-0.5", "12", "0", "7", "-0.001", "0.5"]
