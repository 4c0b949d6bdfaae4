"""floodecon: flood-hazard events and multi-regional input-output accounts on Spark.

The package is a set of DataFrame-to-DataFrame operators (``operators``), readers and
writers (``sources``), column-expression helpers (``functions``), jobs that run a
whole question over stored tables (``plans``) and incremental landing jobs
(``streaming``).
"""

__version__ = "0.1.0"
