"""paddock: motor-racing results analytics on Apache Spark.

Raw feeds (CSV, JSON and Parquet exports of a racing results database) are loaded
into typed, snake-cased datasets, joined into race-result tables, and turned into
season standings, dominance rankings, lap and pit analyses, data-quality reports
and incremental/streaming loads. Every job is a DataFrame plan that Catalyst
optimizes; nothing is computed on the driver.
"""

__version__ = "0.1.0"
