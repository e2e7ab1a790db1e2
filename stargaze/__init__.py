"""stargaze: Spark-native analytics for landed product reviews.

The package ingests tab-separated review deliveries, profiles and cleans
them, derives calendar, text and categorical features, trains and tunes a
logistic-regression classifier, and evaluates scored reviews. Every job is
a function from DataFrames to DataFrames built on Spark SQL and MLlib, so
Catalyst plans it and the work scales with the cluster.

Sub-packages:

* ``functions``  column expressions (text cleaning, dates, labels, hashes)
* ``sources``    readers and writers for landing text, tables and zones
* ``operators``  DataFrame transformations (cleaning, profiling, metrics...)
* ``plans``      table-level jobs that read the review tables by location
* ``streaming``  Structured Streaming versions of the landing jobs

``python -m stargaze --list`` lists the table-level jobs; ``python -m
stargaze JOB TABLES_DIR OUTPUT`` runs one and writes its result as Parquet.
"""

__version__ = "0.1.0"
