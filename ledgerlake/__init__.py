"""ledgerlake: retail-banking analytics as Spark DataFrame jobs.

Reports, fraud detectors, integrity checks, ledger posting and streaming
ingestion over the bank's twelve tables, written with Spark's built-in
functions so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
