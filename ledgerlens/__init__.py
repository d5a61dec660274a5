"""ledgerlens: school spending analytics on Apache Spark.

The library turns a city's payment ledger and its school roster into per-school
spending figures.  Every operator is a function from DataFrames to a DataFrame,
built from Spark's own column expressions, so Catalyst plans, prunes and pushes
down the whole pipeline and the work scales with the cluster.

Packages
--------
functions   column expressions (name cleaning, CSV field splitting, money rounding)
sources     readers and writers (tables, raw extract lines, CSV and JSON outputs)
operators   the ledger, roster, attribution, rollup, peer, audit and report steps
plans       whole jobs over a folder of input tables, one per published result
streaming   Structured Streaming versions of ingestion and running totals
"""

__version__ = "0.1.0"
