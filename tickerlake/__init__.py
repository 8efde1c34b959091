"""tickerlake: equity and portfolio analytics on Spark DataFrames.

From a company master, a raw daily-bar feed, company profile pulls, cash-flow
statement lines and an archive of monthly snapshots, the package builds:

* clean daily bars (one per ticker and exchange-local trading date),
* the monthly market snapshot with multi-period performance,
* a stock screen with moving averages, RSI and recommendations,
* equal-dollar portfolio performance against benchmarks,
* discounted-cash-flow valuations,
* and a partitioned Parquet history of snapshots.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own functions, so one call handles every ticker at once and Catalyst plans it.
"""

__version__ = "0.1.0"
