"""promoscope: retail point-of-sale analytics on Spark.

Weekly exports from several grocery retailers arrive in inconsistent layouts.
This package parses them, conforms them into shared sales, store, product and
calendar tables, and detects promotion weeks by comparing each week's price
with a rolling reference price.  Every operator is a DataFrame-to-DataFrame
function built from Spark's own column expressions, so Catalyst plans and
distributes the work.

Layout:

* ``sources``   - readers for raw exports, lookups and the table sinks.
* ``functions`` - column-level helpers (exact money, text, dates, keys).
* ``operators`` - table operators (conform, promotion rule, incremental
  refresh, data-quality checks, reports, calendars, reshaping).
* ``plans``     - end-to-end jobs that read a folder of input tables.
* ``streaming`` - file-at-a-time ingestion with Structured Streaming.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
