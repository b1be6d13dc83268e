"""Data-lake reconciliation and metadata governance on Spark.

The package compares tables (schema, row counts, records), compares the
table inventories of two environments, and keeps column descriptions in
step with a central dictionary while writing append-only audit tables.

Layout:

* ``functions`` - column expressions shared by the operators
  (white-space stripping, run ids, row equality).
* ``sources``   - readers and writers: lake roots, catalog listings,
  the dictionary CSV, audit tables and text reports.
* ``operators`` - lazy DataFrame-to-DataFrame operators.
* ``plans``     - whole jobs that chain operators, sources and sinks,
  and the ``(spark, lake_root)`` entry points for each job.
* ``streaming`` - Structured Streaming versions of the log analyses and
  of the incremental record diff.
"""

__version__ = "0.1.0"
