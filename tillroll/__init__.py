"""tillroll: batch and streaming retail-transaction analytics on Apache Spark.

The package turns delivered Latin-1 CSV landing files and a typed warehouse
table of invoice lines into totals, reports, exports and loads.  Everything is
expressed with DataFrame and SQL operations so that Catalyst plans it and the
work is spread over the cluster.

Layout:

* ``functions`` - column expressions (decoding, splitting, strict number and
  date parsing, quote-aware CSV tokenising, calendar helpers).
* ``sources``   - readers for landing lines (raw files or a line table) and
  for warehouse tables.
* ``operators`` - reusable relational steps and sinks (filters, keyed sums,
  previews, required-schema appends, CSV/Parquet exports, approximate
  aggregates, market-basket mining).
* ``plans``     - end-to-end batch jobs built from the pieces above.
* ``streaming`` - Structured Streaming versions of the landing load.
"""

__version__ = "0.1.0"
