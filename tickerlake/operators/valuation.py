"""Discounted-cash-flow valuation of every company at once.

Cash flows are reduced per ticker with aggregates; the projection and the
discounting are higher-order functions over ``sequence(1, years)`` inside one
row, so valuing another company is another row, not another loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FREE_CASH_FLOW = "Free Cash Flow"
OPERATING_CASH_FLOW = "Total Cash From Operating Activities"
CAPITAL_EXPENDITURES = "Capital Expenditures"


def cashflow_statements(lines: DataFrame) -> DataFrame:
    """One amount per (symbol, period_end, line_item); a non-null amount wins over NULL."""
    return lines.groupBy("symbol", "period_end", "line_item").agg(F.max("amount").alias("amount"))


def free_cash_flow(statements: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Reported free cash flow, else operating cash flow plus capital expenditure per period.

    The branch is chosen per ticker: any 'Free Cash Flow' line, even with only
    NULL amounts, rules out the derived figure. ``keys`` name a company's statements:
    its symbol, or symbol and valuation date where each date knows other ones.
    """
    item = F.col("line_item")
    per_period = statements.groupBy(*keys, "period_end").agg(
        F.max(F.when(item == FREE_CASH_FLOW, F.col("amount"))).alias("_reported"),
        F.count_if(item == FREE_CASH_FLOW).alias("_has_line"),
        F.max(F.when(item == OPERATING_CASH_FLOW, F.col("amount"))).alias("_ocf"),
        F.max(F.when(item == CAPITAL_EXPENDITURES, F.col("amount"))).alias("_capex"))
    reported = F.max("_has_line").over(Window.partitionBy(*keys)) > 0
    flagged = per_period.withColumn("_reported_branch", reported)
    fcf = F.when(F.col("_reported_branch"), F.col("_reported")).otherwise(F.col("_ocf") + F.col("_capex"))
    return (flagged.withColumn("fcf", fcf).filter(F.col("fcf").isNotNull())
            .select(*keys, "period_end", "fcf",
                    F.when(F.col("_reported_branch"), F.lit("reported")).otherwise(F.lit("derived")).alias("branch")))


def base_cash_flow(fcf: DataFrame, profiles: DataFrame, newest: int = 3,
                   keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Mean of the ``newest`` newest flows, or the newest alone when there are fewer.

    ``shares`` is the latest profile's share count; ``usable`` requires a base
    and a share count above zero.
    """
    desc = Window.partitionBy(*keys).orderBy(F.col("period_end").desc())
    ranked = fcf.withColumn("_k", F.row_number().over(desc))
    agg = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.when(F.col("_k") <= newest, F.col("fcf"))).alias("_mean"),
        F.max_by("fcf", F.col("period_end")).alias("_newest"))
    base = F.when(F.col("periods") >= newest, F.col("_mean")).otherwise(F.col("_newest"))
    shares = profiles.select(*keys, F.col("sharesOutstanding").alias("shares"))
    out = agg.select(*keys, "periods", base.alias("base_fcf")).join(shares, list(keys), "left")
    usable = F.coalesce((F.col("base_fcf") > 0) & (F.col("shares") > 0), F.lit(False))
    return out.withColumn("usable", usable)


def _check_years(years: int) -> None:
    if int(years) < 1:
        raise ValueError(f"years must be at least 1, got {years}")


def present_value(base: Column, growth: Column, discount: Column, years: int) -> Column:
    """Sum over t = 1..years of ``base * (1 + growth)^t / (1 + discount)^t``."""
    _check_years(years)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(int(years))), F.lit(0.0),
        lambda acc, t: acc + base * F.pow(F.lit(1.0) + growth, t) / F.pow(F.lit(1.0) + discount, t))


def terminal_value(base: Column, growth: Column, discount: Column, terminal_growth: Column, years: int) -> Column:
    """Last projected flow times ``(1 + terminal_growth) / (discount - terminal_growth)``; 0 unless discount is larger."""
    _check_years(years)
    last_flow = base * F.pow(F.lit(1.0) + growth, F.lit(int(years)))
    return F.when(discount > terminal_growth,
                  last_flow * (F.lit(1.0) + terminal_growth) / (discount - terminal_growth)).otherwise(F.lit(0.0))


def value_per_share(base: Column, shares: Column, growth: Column, discount: Column,
                    terminal_growth: Column, years: int) -> Column:
    pv = present_value(base, growth, discount, years)
    tv = terminal_value(base, growth, discount, terminal_growth, years)
    intrinsic = pv + tv / F.pow(F.lit(1.0) + discount, F.lit(int(years)))
    return intrinsic / shares


def with_intrinsic_value(base: DataFrame, growth: float = 0.03, years: int = 10, discount: float = 0.10,
                         terminal_growth: float = 0.02) -> DataFrame:
    """Every row of ``base`` with its projected, terminal and intrinsic value and value per share; NULL unless usable."""
    _check_years(years)
    g, d, tg = F.lit(float(growth)), F.lit(float(discount)), F.lit(float(terminal_growth))
    b = F.when(F.col("usable"), F.col("base_fcf"))
    intrinsic = F.col("pv_fcf") + F.col("terminal_value") / F.pow(F.lit(1.0) + d, F.lit(int(years)))
    return (base.withColumn("pv_fcf", F.when(b.isNotNull(), present_value(b, g, d, years)))
            .withColumn("terminal_value", F.when(b.isNotNull(), terminal_value(b, g, d, tg, years)))
            .withColumn("intrinsic_value", intrinsic)
            .withColumn("value_per_share", F.when(F.col("usable"), F.col("intrinsic_value") / F.col("shares"))))


def dcf_valuation(base: DataFrame, growth: float = 0.03, years: int = 10, discount: float = 0.10,
                  terminal_growth: float = 0.02) -> DataFrame:
    """Intrinsic value of every usable company, in total and per share."""
    return (with_intrinsic_value(base.filter(F.col("usable")), growth, years, discount, terminal_growth)
            .select("symbol", "base_fcf", "pv_fcf", "terminal_value", "intrinsic_value", "value_per_share"))


def with_verdict(priced: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Margin of ``value_per_share`` over ``price``, and 'Undervalued', 'Fair' or 'Overvalued'; NULL where either is missing."""
    margin = F.when(F.col("price").isNotNull(),
                    F.try_divide(F.col("value_per_share") - F.col("price"), F.col("value_per_share")))
    m = F.col("margin")
    verdict = (F.when(m.isNull(), F.lit(None).cast("string"))
               .when(m >= F.lit(float(threshold)), F.lit("Undervalued"))
               .when(m >= 0, F.lit("Fair"))
               .otherwise(F.lit("Overvalued")))
    return priced.withColumn("margin", margin).withColumn("verdict", verdict)


def margin_of_safety(values: DataFrame, quotes: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Margin of value per share over the quoted price, with its verdict."""
    priced = values.join(quotes.select("symbol", F.col("current_price").alias("price")), "symbol", "left")
    return with_verdict(priced, threshold)


def dcf_sensitivity(base: DataFrame, growths: list[float], discounts: list[float], years: int = 10,
                    terminal_growth: float = 0.02) -> DataFrame:
    """Value per share of every usable company at every (growth, discount) point of a fixed grid."""
    _check_years(years)
    grid = base.filter(F.col("usable")).select(
        "symbol", "base_fcf", "shares",
        F.explode(F.array(*[F.lit(float(g)) for g in growths])).alias("growth"))
    grid = grid.withColumn("discount", F.explode(F.array(*[F.lit(float(d)) for d in discounts])))
    vps = value_per_share(F.col("base_fcf"), F.col("shares"), F.col("growth"), F.col("discount"),
                          F.lit(float(terminal_growth)), years)
    return grid.select("symbol", "growth", "discount", vps.alias("value_per_share"))


def implied_discount_rate(base: DataFrame, quotes: DataFrame, growth: float = 0.03, years: int = 10,
                          terminal_growth: float = 0.02, steps: int = 60) -> DataFrame:
    """Discount rate in (terminal_growth, 1] at which value per share equals the price.

    Value falls as the discount rises, so bisection over ``steps`` halvings
    (an ``aggregate`` over a sequence, inside the row) finds the unique root.
    NULL when even a discount of 1 leaves the value above the price.
    """
    _check_years(years)
    g, tg = F.lit(float(growth)), F.lit(float(terminal_growth))
    priced = (base.filter(F.col("usable"))
              .join(quotes.select("symbol", F.col("current_price").alias("price")), "symbol")
              .filter(F.col("price") > 0))
    b, s, p = F.col("base_fcf"), F.col("shares"), F.col("price")

    def vps(rate: Column) -> Column:
        return value_per_share(b, s, g, rate, tg, years)

    start = F.struct(tg.alias("lo"), F.lit(1.0).alias("hi"))

    def halve(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / F.lit(2.0)
        above = vps(mid) > p
        return F.struct(F.when(above, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(above, acc["hi"]).otherwise(mid).alias("hi"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(int(steps))), start, halve)
    rate = (found["lo"] + found["hi"]) / F.lit(2.0)
    return priced.select("symbol", "price", F.when(vps(F.lit(1.0)) <= p, rate).alias("implied_rate"))
