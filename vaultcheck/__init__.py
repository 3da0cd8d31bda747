"""vaultcheck: quality and reconciliation checks for a Data Vault warehouse, on Spark.

Every check takes DataFrames and returns a lazy DataFrame built from Spark's own
expressions, so table rows stay on the executors and only small results (metrics,
offending keys) ever need to be collected or written.

Subpackages:

* ``sources``   - reading warehouse tables, catalog snapshots, histories and reports
* ``functions`` - column expressions shared by the checks (null-safe comparison,
  recoding, whitespace stripping, date windows)
* ``operators`` - the checks themselves: reconciliation, uniqueness, version history,
  catalog drift, vault traversal and profiling
* ``plans``     - reconciliation cases and the audit runs that combine operators
* ``streaming`` - the same checks kept up to date from a satellite read as a stream
* ``jobs``      - one entry point per report, taking ``(spark, warehouse_dir)``
"""

__version__ = "0.1.0"
