"""Discounted cash flow: worked values from the formula, the sensitivity grid and the reverse solve."""

from __future__ import annotations

import pytest

from tickerlake.operators import valuation as V


def dcf(base, shares, g=0.03, d=0.10, tg=0.02, years=10):
    pv = sum(base * (1 + g) ** t / (1 + d) ** t for t in range(1, years + 1))
    tv = base * (1 + g) ** years * (1 + tg) / (d - tg) if d > tg else 0.0
    total = pv + tv / (1 + d) ** years
    return pv, tv, total, total / shares


@pytest.fixture
def base(spark):
    return spark.createDataFrame([("A", 100.0, 10.0, True), ("B", -50.0, 5.0, True), ("C", 1.0, 0.0, False)],
                                 "symbol string, base_fcf double, shares double, usable boolean")


def test_worked_value(base):
    got = {r.symbol: r for r in V.dcf_valuation(base).collect()}
    assert set(got) == {"A", "B"}
    for sym, b, s in (("A", 100.0, 10.0), ("B", -50.0, 5.0)):
        pv, tv, total, vps = dcf(b, s)
        assert got[sym].pv_fcf == pytest.approx(pv)
        assert got[sym].terminal_value == pytest.approx(tv)
        assert got[sym].intrinsic_value == pytest.approx(total)
        assert got[sym].value_per_share == pytest.approx(vps)


def test_terminal_value_is_zero_unless_discount_exceeds_terminal_growth(base):
    got = V.dcf_valuation(base, discount=0.02, terminal_growth=0.02).filter("symbol = 'A'").first()
    assert got.terminal_value == 0.0


def test_years_must_be_positive(base):
    with pytest.raises(ValueError):
        V.dcf_valuation(base, years=0)


def test_sensitivity_grid(base):
    grid = V.dcf_sensitivity(base, [0.0, 0.05], [0.08, 0.12]).collect()
    assert len(grid) == 8
    for r in grid:
        b, s = (100.0, 10.0) if r.symbol == "A" else (-50.0, 5.0)
        assert r.value_per_share == pytest.approx(dcf(b, s, g=r.growth, d=r.discount)[3])


def test_implied_rate_reprices(spark, base):
    price = dcf(100.0, 10.0, d=0.15)[3]
    quotes = spark.createDataFrame([("A", price)], "symbol string, current_price double")
    row = V.implied_discount_rate(base, quotes).filter("symbol = 'A'").first()
    assert row.implied_rate == pytest.approx(0.15, abs=1e-6)


def test_margin_verdicts(spark):
    values = spark.createDataFrame([("A", 10.0), ("B", 10.0), ("C", 10.0), ("D", 10.0)],
                                   "symbol string, value_per_share double")
    quotes = spark.createDataFrame([("A", 5.0), ("B", 9.0), ("C", 12.0)], "symbol string, current_price double")
    got = {r.symbol: r.verdict for r in V.margin_of_safety(values, quotes).collect()}
    assert got == {"A": "Undervalued", "B": "Fair", "C": "Overvalued", "D": None}
