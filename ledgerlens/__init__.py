"""ledgerlens: table analytics on Apache Spark.

Three families of work over raw, loosely typed exports:

* epidemic daily reports: rates, peaks, running vaccination totals, latest-report merging;
* an order book: demand, turnover, reordering, warehouse stock and integrity checks;
* property transfer records: date parsing, address filling and splitting, recoding, de-duplication.

Every operator is a DataFrame transformation built from Spark's own expressions, so Catalyst
plans, prunes and pushes down filters, and the work runs on the executors.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
