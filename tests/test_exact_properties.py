"""Exact arithmetic against Python's decimal module, on generated values."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridelens.functions.exact import money_mean, money_sum, ratio_half_up

# Amounts written with two decimals, some with three or more (the slow path).
two_places = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: c / 100)
more_places = st.integers(min_value=-10**9, max_value=10**9).map(lambda m: m / 1000)
amounts = st.one_of(two_places, two_places, more_places)


def _written(x: float) -> Decimal:
    return Decimal(repr(x))


def _half_up(d: Decimal, places: int = 2) -> float:
    return float(d.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amounts, min_size=1, max_size=40))
def test_sum_and_mean_are_exact(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(3)
    got = df.agg(money_sum("x"), money_mean("x"), money_sum("(x + 0D)"), money_mean("(x + 0D)")).collect()[0]
    total = sum((_written(v) for v in values), Decimal(0))
    assert got[0] == got[2] == _half_up(total)
    assert got[1] == got[3] == _half_up(total / len(values))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(amounts, amounts.filter(lambda d: d > 0)), min_size=1, max_size=20))
def test_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "a double, b double")
    rows = df.select("a", "b", ratio_half_up("a", "b"), ratio_half_up("(a + 0D)", "(b + 0D)")).collect()
    for a, b, by_name, by_text in rows:
        want = _half_up(_written(a) / _written(b))
        assert by_name == by_text == want


def test_no_amount_is_left_out(spark):
    inf = float("inf")
    cases = [
        ([2e18, 5.0], 2e18, 1e18),
        ([inf, 5.0], inf, inf),
        ([4e-7] * 100_000, 0.04, 0.0),
        ([1.005, None, float("nan")], 1.01, 1.01),
    ]
    for values, total, mean in cases:
        df = spark.createDataFrame([(v,) for v in values], "x double")
        assert df.agg(money_sum("x"), money_mean("x")).first() == (total, mean), values[:2]


def test_ratio_of_very_small_and_large_numbers(spark):
    # Fares over distances, and what they come to for each km.
    cases = [(1.0, 1e-7, 1e7), (1e20, 4.0, 2.5e19), (5.0, float("inf"), 0.0), (1.0, 0.0, None), (None, 1.0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a double, b double")
    assert [r[0] for r in df.select(ratio_half_up("a", "b")).collect()] == [want for *_, want in cases]
