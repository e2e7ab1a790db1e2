"""Pearson correlation matrices as long (a, b, corr) tables.

All pairs come from one aggregation of sample covariances and standard
deviations (numerically stable central moments, partial per task). A
constant variable has no correlation: its entries are NULL rather than an
error or NaN.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.schema import CATEGORY_COLUMNS


def _pairwise(df: DataFrame, variables: dict[str, Column]) -> tuple:
    names = list(variables)
    cols = {f"v{i}": expr.cast("double") for i, expr in enumerate(variables.values())}
    data = df.select(*[expr.alias(alias) for alias, expr in cols.items()])
    keys = list(cols)
    aggs = [F.stddev_samp(k).alias(f"sd_{k}") for k in keys]
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            aggs.append(F.covar_samp(a, b).alias(f"cov_{a}_{b}"))
    return data, names, keys, aggs


def _entry(sd_a: Column, sd_b: Column, cov: Column | None) -> Column:
    if cov is None:
        return F.when(sd_a > 0, F.lit(1.0))
    value = cov / (sd_a * sd_b)
    return F.when((sd_a > 0) & (sd_b > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value)))


def correlation_matrix(df: DataFrame, variables: dict[str, Column], complete_rows: bool = True) -> DataFrame:
    """Pearson correlations of named expressions: one row per ordered pair.

    With ``complete_rows`` a row with a NULL in any variable is left out of
    every pair. Columns: col_a, col_b, corr.
    """
    data, names, keys, aggs = _pairwise(df, variables)
    if complete_rows:
        data = data.dropna(how="any")
    wide = data.agg(*aggs)
    rows = []
    for i, a in enumerate(keys):
        for j, b in enumerate(keys):
            cov = None if i == j else F.col(f"cov_{a}_{b}" if i < j else f"cov_{b}_{a}")
            rows.append(
                F.struct(
                    F.lit(names[i]).alias("col_a"),
                    F.lit(names[j]).alias("col_b"),
                    _entry(F.col(f"sd_{a}"), F.col(f"sd_{b}"), cov).alias("corr"),
                )
            )
    return wide.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def category_slots(df: DataFrame, columns: list[str] | None = None) -> list[tuple[str, str | None, str]]:
    """One-hot slots (column, value, name) in encoder order.

    For each column, its distinct non-null values by descending row count,
    ties by ascending text, then a slot for NULL named '{column}___unknown'.
    The distinct values are collected: a model-sized list.
    """
    from stargaze.operators.features import category_frequencies

    columns = list(columns or CATEGORY_COLUMNS)
    freq = category_frequencies(df, columns).orderBy("column_name", "category_index").collect()
    by_col = {c: [] for c in columns}
    for r in freq:
        by_col[r["column_name"]].append(r["value"])
    slots = []
    for c in columns:
        for v in by_col[c]:
            slots.append((c, v, f"{c}___unknown" if v is None else f"{c}_{v}"))
    return slots


def slot_correlation_matrix(df: DataFrame, slots: list[tuple[str, str | None, str]], numeric: dict[str, Column]) -> DataFrame:
    """Correlations between one-hot slots and numeric variables, by position.

    One aggregation counts the rows of each combination of categories and sums
    the numeric variables, their squares and products; every correlation
    follows from that table, whose size is the number of combinations, not of
    rows. Slots may share a name. NULL numbers count as 0. Columns: slot_a,
    slot_b, pos_a, pos_b, corr (NULL when either variable is constant).
    """
    columns = list(dict.fromkeys(c for c, _, _ in slots))
    k = len(numeric)
    values = {f"_x{i}": F.coalesce(e.cast("double"), F.lit(0.0)) for i, e in enumerate(numeric.values())}
    sums = [F.sum(x).alias(f"_s{i}") for i, x in enumerate(values)]
    products = [F.sum(F.col(x) * F.col(y)).alias(f"_p{i}_{j}") for i, x in enumerate(values) for j, y in enumerate(values)]
    groups = df.withColumns(values).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), *sums, *products).collect()
    names = [name for _, _, name in slots] + list(numeric)
    place = {(c, v): i for i, (c, v, _) in enumerate(slots)}
    total, gram = np.zeros(len(names)), np.zeros((len(names), len(names)))
    last = list(range(len(slots), len(names)))
    for g in groups:
        hit = [place[c, g[c]] for c in columns if (c, g[c]) in place]
        number = np.array([g[f"_s{i}"] for i in range(k)])
        total[hit] += g["_n"]
        total[last] += number
        gram[np.ix_(hit, hit)] += g["_n"]
        gram[np.ix_(hit, last)] += number
        gram[np.ix_(last, hit)] += number[:, None]
        gram[np.ix_(last, last)] += np.array([[g[f"_p{i}_{j}"] for j in range(k)] for i in range(k)]).reshape(k, k)
    n = sum(g["_n"] for g in groups)
    spread = n * gram - np.outer(total, total)
    scale = np.sqrt(np.clip(np.diag(spread), 0, None))
    rows = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            varied = scale[i] > 0 and scale[j] > 0
            value = 1.0 if i == j else float(np.clip(spread[i, j] / (scale[i] * scale[j]), -1, 1)) if varied else None
            rows.append((a, b, i, j, value if varied else None))
    return df.sparkSession.createDataFrame(rows, "slot_a string, slot_b string, pos_a int, pos_b int, corr double")
