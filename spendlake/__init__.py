"""spendlake: public-spending ETL and analytics on Apache Spark.

The package turns landed government payment-card statements (extracted text
lines or monthly ZIP archives) into a typed transaction table with stable
cardholder and payee ids, reports on data quality before and after cleaning,
unpacks landed procurement API pages into agency, unit and tender tables, and
runs audit analytics over the result.

Layout:

* ``functions`` - Column expressions (text folding, keys, parsers, JSON).
* ``sources``   - readers and writers: tables, ZIP archives, API pages, sinks.
* ``operators`` - DataFrame-to-DataFrame transformations and reports.
* ``plans``     - runnable jobs ``(spark, data_dir, ...) -> DataFrame`` that
  read the landed tables and chain operators.
* ``streaming`` - Structured Streaming versions of the loads.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
