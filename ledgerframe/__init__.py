"""On-chain analytics as composable Spark DataFrame jobs.

The package turns raw chain tables (event logs, transactions, internal
traces, exchange trades, minute prices and a few lookups) into decoded
transfers, balances, wallet ledgers, address classifications and USD
prices.  Every operator is a plain ``DataFrame -> DataFrame`` (or
``Column -> Column``) function, so Spark's optimizer sees one declarative
plan per report and can push filters into the Parquet scans, prune
columns and aggregate partially before each shuffle.

Layout:

* ``functions`` - column expressions: hex and address codecs, exact
  256-bit amount decoding, unit scaling, time buckets, Keccak checksums.
* ``sources``   - declared table schemas, scans, ingest jobs and exports.
* ``operators`` - the reusable DataFrame operators (transfers, balances,
  wallets, identity, prices, trades, graph, quality, statistics).
* ``plans``     - ready-made reports over a folder of tables, one function
  of ``(spark, root)`` per report.
* ``streaming`` - incremental versions of the transfer decoder and the
  hourly trade-price median.
"""

import sys

from pyspark import cloudpickle

# The pandas UDFs defined in this package are shipped to Python workers by
# value, so executors need not have the package on their import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
