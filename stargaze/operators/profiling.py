"""Profiling a table: per-column counts, types and numeric summaries.

``profile_table`` reads the input once. Each row becomes one entry per numeric
column, holding its value, and one entry that spells which columns are missing;
a partial aggregation right after the scan folds equal entries. Few patterns of
missing columns occur, and they give all null counts. Exact quartiles come from
running totals over the counted values, spread over many tasks, rather than
from holding every value in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.operators.ranking import join_on, running_totals
from stargaze.sources.storage import checkpointed, stored

ROW = "__row__"
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _integer(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def _float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _missing(dtype: T.DataType, c: Column) -> Column:
    return (c.isNull() | F.isnan(c)) if _float(dtype) else c.isNull()


def column_info(df: DataFrame) -> DataFrame:
    """Position (1-based), name, Spark type and integer/float class per column."""
    spark = df.sparkSession
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), _integer(f.dataType), _float(f.dataType))
        for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, is_integer boolean, is_float boolean"
    return spark.createDataFrame(rows, schema)


def value_counts(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Folded entries: (group..., column_name, value, missing, n).

    Numeric columns have an entry per distinct value, as a double. Entries
    named '__row__' count rows by ``missing``: a text with a 1 for each missing
    column and a 0 for the others, in column order. Group columns have entries
    too, from which ``profile_counts`` can profile the whole table.
    """
    group_cols = list(group_cols or [])
    fields = df.schema.fields
    entry = lambda name, value, missing: F.struct(
        F.lit(name).alias("column_name"), value.cast("double").alias("value"), missing.cast("string").alias("missing")
    )
    none = F.lit(None)
    flags = F.concat(*[F.when(_missing(f.dataType, F.col(f"`{f.name}`")), "1").otherwise("0") for f in fields])
    entries = [entry(ROW, none, flags)]
    for f in fields:
        if _integer(f.dataType) or _float(f.dataType):
            value = F.col(f"`{f.name}`")
            entries.append(entry(f.name, F.when(~_missing(f.dataType, value), value), none))
    unfolded = df.select(*group_cols, F.explode(F.array(*entries)).alias("e")).select(*group_cols, "e.*")
    return unfolded.groupBy(*group_cols, "column_name", "value", "missing").agg(F.count(F.lit(1)).alias("n"))


def _null_counts(counts: DataFrame, group_cols: list[str], columns: list[str]) -> DataFrame:
    """(group..., column_name, row_count, rows_with_nulls, non_null) from the patterns of missing columns.

    A missing group value makes no row incomplete.
    """
    flags = F.col("missing")
    for c in set(group_cols) & set(columns):
        flags = F.overlay(flags, F.lit("0"), columns.index(c) + 1)
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    present = [total(F.substring("missing", i + 1, 1) == "0").alias(f"_p{i}") for i in range(len(columns))]
    wide = counts.where(F.col("column_name") == ROW).groupBy(*group_cols).agg(
        total(F.lit(True)).alias("row_count"), total(flags.contains("1")).alias("rows_with_nulls"), *present
    )
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("non_null")) for i, c in enumerate(columns) if c not in group_cols]
    return wide.select(*group_cols, "row_count", "rows_with_nulls", F.explode(F.array(*entries)).alias("e")).select(
        *group_cols, "row_count", "rows_with_nulls", "e.*"
    )


def _quartiles(counts: DataFrame, keys: list[str]) -> DataFrame:
    ranked = running_totals(counts.select(*keys, "value", "n"), keys, "value", ["n"])
    sizes = ranked.groupBy(*keys).agg(F.sum("n").alias("_count"))
    ranked = join_on(ranked, sizes, keys)
    aggs = []
    for name, p in QUARTILES.items():
        pos = F.lit(p) * (F.col("_count") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = (F.col("n_before") <= rank) & (rank < F.col("n_before") + F.col("n"))
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"_{name}_{side}"))
        aggs.append(F.first(pos - F.floor(pos)).alias(f"_{name}_frac"))
    picked = ranked.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for name in QUARTILES:
        lo, hi, frac = (F.col(f"_{name}_{s}").cast("double") for s in ("lo", "hi", "frac"))
        out.append((lo + frac * (hi - lo)).alias(name))
    return picked.select(*out)


def profile_table(df: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """One row per (group, column) profiling the table in one scan.

    Columns: position, column_name, data_type, row_count, rows_with_nulls,
    non_null, missing, is_integer, is_float, mean, stddev (sample), min,
    q1, median, q3, max. Numeric statistics are for integer and float columns;
    the quartiles interpolate linearly at p(n-1). With ``group_cols`` (such as
    ``['source_file']``) every landing file is profiled separately.

    The folded entries are checkpointed so that the later passes reuse them
    instead of scanning the input again.
    """
    group_cols = list(group_cols or [])
    return profile_counts(df, checkpointed(value_counts(df, group_cols)), group_cols)


def profile_table_and_files(df: DataFrame, file_col: str = "source_file") -> tuple[DataFrame, DataFrame]:
    """Profiles of the whole table and of every landing file, from one scan.

    The whole table is profiled as one more file, so that values are put in
    order once for both. The profiles are stored.
    """
    file, whole = "_file", "_whole"
    by_file = checkpointed(value_counts(df, [file_col]).withColumnsRenamed({file_col: file}).withColumn(whole, F.lit(False)))
    totals = by_file.groupBy("column_name", "value", "missing").agg(F.sum("n").alias("n"))
    totals = totals.select(F.lit(None).cast(df.schema[file_col].dataType).alias(file), *totals.columns, F.lit(True).alias(whole))
    # A missing file name makes a row of the table incomplete, but not one of the file.
    named = F.overlay("missing", F.lit("0"), df.columns.index(file_col) + 1)
    counts = by_file.withColumn("missing", named).unionByName(totals)
    both = stored(profile_counts(df, counts, [file, whole]), "profiles")
    files = both.where(~F.col(whole) & (F.col("column_name") != file_col)).withColumnsRenamed({file: file_col})
    return both.where(whole).drop(file, whole), files.drop(whole)


def profile_counts(df: DataFrame, counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """The profile of ``df``, of which only the schema is used, from its ``value_counts``."""
    keys = [*group_cols, "column_name"]
    values = counts.where(F.col("value").isNotNull() & ~F.col("column_name").isin(*group_cols))
    moments = values.groupBy(*keys).agg(
        (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    spread = join_on(values, moments.select(*keys, "mean"), keys)
    dev = F.col("n") * F.pow(F.col("value") - F.col("mean"), 2)
    spread = spread.groupBy(*keys).agg(F.sum(dev).alias("_ss"), F.sum("n").alias("_k"))
    spread = spread.select(*keys, F.when(F.col("_k") > 1, F.sqrt(F.col("_ss") / (F.col("_k") - 1))).alias("stddev"))
    info = column_info(df).where(~F.col("column_name").isin(*group_cols))
    nulls = _null_counts(counts, group_cols, df.columns)
    stats = join_on(join_on(moments, spread, keys, "left"), _quartiles(values, keys), keys, "left")
    result = join_on(nulls, stats, keys, "left").join(info, "column_name")
    return result.select(
        *group_cols,
        "position",
        "column_name",
        "data_type",
        "row_count",
        "rows_with_nulls",
        "non_null",
        (F.col("row_count") - F.col("non_null")).alias("missing"),
        "is_integer",
        "is_float",
        "mean",
        "stddev",
        "min",
        "q1",
        "median",
        "q3",
        "max",
    )


def profile_by_file(df: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Per file and column: the file's rows, the column's values present and missing.

    Empty and blank strings count as present. One aggregation, partial per
    task, so a file holding most rows does not overload one task.
    """
    columns = [c for c in df.columns if c != file_col]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_nn_{i}") for i, c in enumerate(columns)]
    wide = df.groupBy(file_col).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_nn_{i}").alias("non_null"))
            for i, c in enumerate(columns)
        ]
    )
    long = wide.select(file_col, "_rows", F.explode(entries).alias("e"))
    return long.select(
        file_col,
        "e.column_name",
        F.col("_rows").alias("row_count"),
        "e.non_null",
        (F.col("_rows") - F.col("e.non_null")).alias("missing"),
    )


def approx_quartiles(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count, min and max with approximate quartiles per integer column.

    Quartiles come from Spark's quantile sketch: each is a value of the
    column whose rank is within n/accuracy of the exact one, in bounded
    memory whatever the number of distinct values. One aggregation.
    """
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("bigint")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("non_null"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q1"),
                F.col(f"q{i}")[1].alias("median"),
                F.col(f"q{i}")[2].alias("q3"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def preview(df: DataFrame, order_cols: list, n: int = 20) -> DataFrame:
    """First ``n`` rows in a stated order (a top-n: each task keeps only n rows)."""
    return df.orderBy(*order_cols).limit(n)


def columns_with_nulls(profile: DataFrame) -> DataFrame:
    """Columns of a profile holding any missing value."""
    return profile.where(F.col("missing") > 0).select("position", "column_name", "missing")


def columns_by_type(profile: DataFrame, kind: str) -> DataFrame:
    """Columns of a profile whose type is integer (``kind='integer'``) or float."""
    flag = "is_integer" if kind == "integer" else "is_float"
    return profile.where(F.col(flag)).select("position", "column_name", "data_type")


def missing_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(column_name, missing) for each column: NULL, or NaN in float columns.

    One aggregation of ``count_if`` over the table, then unpivoted.
    """
    columns = list(columns or df.columns)
    fields = {f.name: f.dataType for f in df.schema.fields}
    wide = df.agg(*[F.count_if(_missing(fields[c], F.col(c))).alias(f"m{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def min_max_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-null count, min and max per column, as text (Spark's ``summary``).

    Text compares by UTF-8 bytes, not by length.
    """
    return df.select(*columns).summary("count", "min", "max")
