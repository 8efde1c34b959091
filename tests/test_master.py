"""The company master: curation keeps the first row of each ticker in file order, with clean fields."""

from __future__ import annotations

from tickerlake.operators import master as M
from tickerlake.plans import capture

COLUMNS = ("row_no long, YahooSymbolClean string, symbol string, companyName string, exchange_code string, "
           "country string, industry string, main_industry string, sub_industry string, "
           "HQ_Lat double, HQ_Lon double")

# Made-up master rows: repeats, blanks, a plain-symbol fallback, suffixes and a bad HQ.
ROWS = [
    (0, " ACME.L ", None, " Acme plc ", "LSE", "united kingdom", "remote_sensing", None, "Imagery", 51.5, -0.1),
    (1, "ACME.L", None, "Acme duplicate", "LSE", "UK", "gis", "GIS", None, 51.5, -0.1),
    (2, "  ", "BETA", "Beta Inc", "", "usa", "", "Mapping", "", 95.0, 10.0),
    (3, None, None, "No ticker", None, None, None, None, None, None, None),
    (4, "GAMMA", None, "", "NYSE", " canada ", "earth_observation", "", None, 45.0, -75.0),
    (5, "BETA", None, "Beta again", None, None, None, None, None, 1.0, 1.0),
] + [(6 + i, "HOT", None, f"Hot {i}", "X", "x", "hot_topic", None, None, 0.0, 0.0) for i in range(40)] + [
    (46, "BRK.B.US", None, "Two dots", "X", "uk", None, None, None, None, 1.0)]


def _blank(v):
    if v is None:
        return None
    v = v.strip()
    return v or None


def _expected(rows):
    out = {}
    for r in sorted(rows, key=lambda r: r[0]):
        ticker = _blank(r[1]) or _blank(r[2])
        if ticker is None or ticker in out:
            continue
        base, suffix = ticker.rsplit(".", 1) if "." in ticker else (ticker, None)
        industry = _blank(r[6])
        label = _blank(r[7]) or (industry.replace("_", " ").title() if industry else None)
        country = _blank(r[5])
        located = [(x[9], x[10]) for x in rows if (_blank(x[1]) or _blank(x[2])) == ticker and None not in (x[9], x[10])
                   and -90 <= x[9] <= 90 and -180 <= x[10] <= 180]
        out[ticker] = (r[0], ticker, base, suffix, _blank(r[3]), _blank(r[4]),
                       None if not country else country.upper() if len(country) <= 3 else country.title(), industry, label, _blank(r[8]),
                       *(located[0] if located else (None, None)))
    return sorted(out.values())


def test_curation_matches_brute_force(spark):
    companies = spark.createDataFrame(ROWS, COLUMNS).repartition(3)
    got = sorted(tuple(r) for r in M.curate_master(companies).collect())
    assert got == _expected(ROWS)
    assert [r[1] for r in got] == ["ACME.L", "BETA", "GAMMA", "HOT", "BRK.B.US"]
    assert [(r[2], r[3], r[6], r[10]) for r in got if r[1] in ("BETA", "BRK.B.US")] == [("BETA", None, "USA", 1.0), ("BRK.B", "US", "UK", None)]


def test_every_rule_that_resolves_a_ticker(spark):
    symbols = spark.createDataFrame([("AAA",), ("BBB.L",), ("CC.L",), ("CC.PA",), (" DD",)], "symbol string")
    master = [("AAA", None, "AAA", "exact"), (" DD", None, " DD", "exact"), ("\tAAA ", None, "AAA", "trimmed"), ("aaa", "BBB", None, "none"),
              (None, " BBB", "BBB.L", "base"), ("", "AAA", "AAA", "base"), (" ", "CC", None, "ambiguous"), (None, "XX", None, "none"),
              (None, None, None, "none"), (None, " ", None, "none"), (None, "BBB.L", None, "none"), ("AAA", None, "AAA", "exact")]
    rows = [(i, a, b) for i, (a, b, _, _) in enumerate(master)]
    got = M.resolve_tickers(spark.createDataFrame(rows, "row_no long, YahooSymbolClean string, symbol string"), symbols)
    assert [(r.feed_symbol, r.method) for r in got.orderBy("row_no").collect()] == [(c, d) for _, _, c, d in master]


def test_unresolved_rows_are_set_aside(spark, odd, tmp_path):
    got = capture.resolve_master_tickers(spark, odd, out=str(tmp_path / "aside"))
    aside = spark.read.parquet(str(tmp_path / "aside"))
    assert got.count() == spark.read.parquet(f"{odd}/companies.parquet").count()
    assert {r.row_no for r in aside.collect()} == {r.row_no for r in got.filter("feed_symbol IS NULL").collect()}
