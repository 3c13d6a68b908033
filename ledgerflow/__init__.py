"""ledgerflow: subscription-revenue analytics on Apache Spark.

The library lands billing tables, CRM API pages and product events with
lineage, stages them as typed DataFrames, keeps an incremental event fact and
a type-2 subscription history, and publishes revenue, product-usage,
marketing-ROI, sales-commission and data-quality marts.

Layout:

* ``functions``  - Column helpers: exact decimal ratios, Python-compatible JSON
  text and content hashes, date-time parsing, calendar spines.
* ``sources``    - explicit table schemas, NDJSON and CRM page readers, raw
  zone landing and the idempotent raw record table.
* ``operators``  - pure ``DataFrame -> DataFrame`` business logic.
* ``plans``      - table storage and the daily build that strings jobs together.
* ``streaming``  - Structured Streaming versions of the event fact and usage.
* ``jobs``       - runnable jobs: read a folder of source tables, run the
  operators, persist what must be persisted, return the result.
"""

__version__ = "0.1.0"
