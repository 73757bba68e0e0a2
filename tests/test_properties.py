"""Property checks of the arithmetic rules against exact Python fractions, and of plan choices.

The numbers are generated by hypothesis for the tests.
"""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from velostar.functions import int_div, round_half_away_units
from velostar.operators import lookup_join

pairs = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(-(10**6), 10**6)),
    min_size=1,
    max_size=40,
)


def exact_div(n: int, d: int):
    if d == 0:
        return None
    q = abs(n) // abs(d)
    return q if (n >= 0) == (d > 0) or q == 0 else -q


def exact_round(n: int, d: int, scale: int):
    if d == 0:
        return None
    value = Fraction(n * 10**scale, d)
    units = abs(value.numerator) * 2 + abs(value.denominator)
    rounded = units // (2 * abs(value.denominator))
    return rounded if value >= 0 else -rounded


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_int_div_and_rounding_match_exact_arithmetic(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", int_div("n", "d").alias("q"), round_half_away_units("n", "d", 2).alias("r")).collect()
    for r in got:
        assert r.q == exact_div(r.n, r.d), (r.n, r.d)
        assert r.r == exact_round(r.n, r.d, 2), (r.n, r.d)


def test_lookup_join_picks_broadcast_or_shuffle(spark):
    fact = spark.range(200).select(F.col("id").alias("line"), (F.col("id") % 3).alias("fk"))
    dim = spark.range(3).select(F.col("id").alias("dk"), F.col("id").cast("string").alias("attr"))
    small = lookup_join(fact, dim, "fk", "dk", dim_rows=3)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small and "Generate" not in small
    large = lookup_join(fact, dim, "fk", "dk", dim_rows=3, max_broadcast_bytes=0)
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert "_spread" in plan and plan.count("Range (0, 200") == 1
    assert large.count() == 200
