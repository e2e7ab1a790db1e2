"""Appending columns computed from texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def annotate(
    docs: DataFrame,
    added: str,
    start: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added`` computed from ``text``.

    ``start`` runs once per task and returns the function that turns a list of
    texts into one list of values per added column. ``keep`` names the columns
    of ``docs`` to return (all by default); those with an added column's name
    are replaced by it.
    """
    new = docs.sparkSession.createDataFrame([], added)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new.columns]
    types = new.toArrow().schema.types
    names = [*keep, *new.columns]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        process = start()
        for batch in batches:
            columns = process(batch.column(text).to_pylist())
            arrays = [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *arrays], names=names)

    schema = docs.select(*[f"`{c}`" for c in keep]).schema
    for field in new.schema:
        schema = schema.add(field)
    inputs = dict.fromkeys([*keep, text])
    return docs.select(*[f"`{c}`" for c in inputs]).mapInArrow(apply, schema)
