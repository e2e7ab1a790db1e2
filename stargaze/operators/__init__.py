"""DataFrame operators: each takes and returns Spark DataFrames.

* ``cleaning``     drop rows missing rating or body, ASCII-only texts, audits,
                   model input columns, length filters
* ``calendar``     calendar columns, counts per year, month, weekday, landing lag
* ``profiling``    one-scan column profiles, per-file counts, sketch quartiles
* ``sampling``     repeatable key-hash samples, splits and folds
* ``ranking``      exact running totals in a column's order, spread over tasks
* ``repeats``      rows with repeated keys apart from the rest
* ``metrics``      confusion counts, ratios, exact and binned AUC, ROC, rankings
* ``correlation``  Pearson matrices of numeric columns and one-hot slots
* ``features``     MLlib feature stages and their row-level (slot, value) views
* ``modeling``     fit, score, cross-validate, tune, save and load the classifier
* ``ingest``       per-file ingest reports, pending files, merge-on-read upserts
"""
