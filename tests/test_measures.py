"""Exact rounding of KPI ratios and of the composite score against rational arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from supplymart.functions.measures import composite_score, rounded_ratio


def half_up(x: Fraction, places: int) -> float:
    scaled = x * 10**places
    sign = -1 if scaled < 0 else 1
    a = abs(scaled)
    whole = a.numerator // a.denominator
    if (a - whole) * 2 >= 1:
        whole += 1
    return float(Fraction(sign * whole, 10**places))


def test_rounded_ratio_matches_rationals(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        d = rng.randint(1, 2000)
        # Many exact ties: numerators that land on a half of the last place.
        n = rng.choice([rng.randint(-5000, 5000), (2 * rng.randint(0, 400) + 1) * d // 2, rng.randint(0, d)])
        rows.append((n, d))
    rows += [(23, 80), (0, 5), (-7, 2), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select(
        "n", "d", rounded_ratio("n", "d", 4).alias("r4"), rounded_ratio("n", "d", 1).alias("r1"),
        rounded_ratio("n", "d", 1, scale=10**6).alias("ppm"),
    ).collect()
    for r in got:
        if r["n"] is None or r["d"] == 0:
            assert r["r4"] is None and r["r1"] is None
            continue
        x = Fraction(r["n"], r["d"])
        assert r["r4"] == half_up(x, 4) and r["r1"] == half_up(x, 1) and r["ppm"] == half_up(x * 10**6, 1), r
    assert [r for r in got if (r["n"], r["d"]) == (23, 80)][0]["r1"] == 0.3


def test_composite_score_matches_rationals(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        shipments = rng.randint(1, 40)
        on_time = rng.randint(0, shipments)
        ordered = rng.randint(1, 400)
        received = rng.randint(0, 2 * ordered)
        inspected = rng.randint(1, 300)
        defects = rng.randint(0, inspected // 10)
        lead_count = rng.randint(1, shipments)
        lead_sum = rng.randint(-5, 40) * lead_count + rng.randint(0, lead_count)
        promised = rng.choice([0, None, rng.randint(1, 45)])
        rows.append((on_time, shipments, received, ordered, defects, inspected, lead_sum, lead_count, promised))
    rows.append((1, 2, 75, 100, 1, 100, 18, 2, 10))  # 35*0.5 + 25*0.75 + 20*0.6 + 20*0.1 = 50.25
    schema = "a long, b long, c long, e long, f long, g long, h long, i long, p int"
    df = spark.createDataFrame(rows, schema)
    score = composite_score(*[F.col(c) for c in ["a", "b", "c", "e", "f", "g", "h", "i", "p"]])
    for r, (a, b, c, e, f, g, h, i, p) in zip(df.select(score.alias("s")).collect(), rows):
        ppm_share = min(Fraction(1), Fraction(f * 40, g))
        lead_share = Fraction(1) if not p else min(Fraction(1), Fraction(h, i * p))
        exact = 35 * Fraction(a, b) + 25 * Fraction(c, e) + 20 * (1 - ppm_share) + 20 * (1 - lead_share)
        assert r["s"] == half_up(exact, 1), (r["s"], float(exact))
    assert df.select(score.alias("s")).collect()[-1]["s"] == 50.3
