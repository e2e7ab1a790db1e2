"""Parsing raw landing lines into typed review rows.

Landing files are tab-separated text with a header line. They are read as
one record per line (``spark.read.text``), which keeps files splittable
across tasks; fields are then cut with ``split`` and typed with ``try_cast``,
all JVM-side. Three readings are offered:

* ``parse_lines``: a headed TSV reader. Short lines are padded with NULL,
  long lines are truncated, empty fields are NULL.
* ``parse_lines_skip_bad``: a lenient table reader. Lines with too many
  fields are skipped and the usual null tokens read as NULL.
* ``validate_lines``: routes each data line to accepted or quarantined with
  the first rule it breaks.

Quotes are ordinary characters in every reading, so one line is always one
record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.columns import strict_integer
from stargaze.functions.dates import parse_review_date
from stargaze.schema import LANDING_FIELDS, LANDING_TYPES

HEADER = "\t".join(LANDING_FIELDS)
BOM = "\ufeff"

# Field texts a lenient table reader takes as NULL (the empty field too).
LENIENT_NULL_TOKENS = ["NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"]

# Field texts that count as a missing required value when validating.
REQUIRED_NULL_TOKENS = ["NA", "N/A", "NULL", "null", "\\N"]

# Validation rules in the order they are checked.
RULES = ["empty", "field_count", "missing_required", "bad_rating", "bad_date"]


def normalise_line(line: Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.when(no_cr.startswith(BOM), no_cr.substr(F.lit(2), F.length(no_cr))).otherwise(no_cr)


def _with_fields(lines: DataFrame) -> DataFrame:
    text = normalise_line(F.col("line"))
    return lines.withColumn("_text", text).withColumn("_fields", F.split(F.col("_text"), "\t", -1))


def _field(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def _typed(name: str, raw: Column) -> Column:
    spark_type = LANDING_TYPES.get(name)
    return (strict_integer(raw, spark_type) if spark_type else raw).alias(name)


def _is_data_line() -> Column:
    return (F.col("_text") != F.lit("")) & (F.col("_text") != F.lit(HEADER))


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Headed TSV reading of landing lines.

    Header and empty lines give no row. Fields are split at each tab;
    missing trailing fields and empty fields are NULL and fields past the
    15th are dropped. Integer fields are typed only when they are an
    optional minus sign and digits in range. ``keep`` names input columns
    (such as file name and line number) carried in front of the fields.
    """
    keep = list(keep if keep is not None else ["file_name", "line_no"])
    df = _with_fields(lines).where(_is_data_line())
    cols = [F.col(k) for k in keep]
    for i, name in enumerate(LANDING_FIELDS):
        cols.append(_typed(name, F.nullif(_field(i), F.lit(""))))
    return df.select(*cols)


def parse_lines_skip_bad(
    lines: DataFrame,
    keep: list[str] | None = None,
    null_values: list[str] | None = None,
) -> DataFrame:
    """Lenient reading: skip lines with too many fields, NULL for null tokens.

    Like ``parse_lines``, but a line with more than 15 fields gives no row
    and a field equal to one of ``null_values`` (default
    ``LENIENT_NULL_TOKENS``) or empty is NULL.
    """
    keep = list(keep if keep is not None else ["file_name", "line_no"])
    tokens = list(LENIENT_NULL_TOKENS if null_values is None else null_values)
    df = (
        _with_fields(lines)
        .where(_is_data_line())
        .where(F.size(F.col("_fields")) <= len(LANDING_FIELDS))
    )
    cols = [F.col(k) for k in keep]
    for i, name in enumerate(LANDING_FIELDS):
        raw = _field(i)
        raw = F.when((raw != F.lit("")) & ~raw.isin(*tokens), raw)
        cols.append(_typed(name, raw))
    return df.select(*cols)


def _missing_required(raw: Column) -> Column:
    return (raw == F.lit("")) | raw.isin(*REQUIRED_NULL_TOKENS)


def validate_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Route each non-header line to accepted or quarantined.

    Adds ``status`` ('accepted' or 'quarantined'), ``reason`` (the first
    broken rule of ``RULES``, NULL when accepted), the original ``line`` and
    the 15 typed fields (NULL on quarantined lines). Header lines give no
    row; every other line gives exactly one.
    """
    keep = list(keep if keep is not None else ["file_name", "line_no"])
    df = _with_fields(lines).where(F.col("_text") != F.lit(HEADER))
    n = F.size(F.col("_fields"))
    rating, body, date = _field(7), _field(13), _field(14)
    reason = (
        F.when(F.col("_text") == F.lit(""), F.lit("empty"))
        .when(n != F.lit(len(LANDING_FIELDS)), F.lit("field_count"))
        .when(_missing_required(rating) | _missing_required(body), F.lit("missing_required"))
        .when(~rating.rlike(r"^[1-5]\z"), F.lit("bad_rating"))
        .when(parse_review_date(date).isNull(), F.lit("bad_date"))
    )
    df = df.withColumn("reason", reason)
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    accepted = F.col("reason").isNull()
    fields = [
        _typed(name, F.when(accepted, F.nullif(_field(i), F.lit("")))) for i, name in enumerate(LANDING_FIELDS)
    ]
    return df.select(*[F.col(k) for k in keep], status.alias("status"), "reason", "line", *fields)


#: Kinds of field text, from narrow to wide, each with one letter.
_KINDS = {"none": "-", "int": "i", "bigint": "l", "number": "n", "date": "d", "text": "t"}


def infer_types(lines: DataFrame) -> DataFrame:
    """Per landing file and column: what its values look like and the type that fits them all.

    Fields are split as in ``parse_lines``; missing and empty fields are not
    values, null tokens are. Counts integers (64 bits), numbers (integers
    of any length and decimals) and dates. ``inferred_type`` is int, bigint,
    double or date, else string. Every file has a row per column, even one
    without data lines. A line becomes a text with the kind of each field, and
    since few such texts occur, counting them moves almost nothing.
    """
    def kind(field: Column) -> Column:
        return (
            F.when(field.isNull() | (field == ""), _KINDS["none"])
            .when(strict_integer(field, "int").isNotNull(), _KINDS["int"])
            .when(strict_integer(field, "bigint").isNotNull(), _KINDS["bigint"])
            .when(field.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), _KINDS["number"])
            .when(parse_review_date(field).isNotNull(), _KINDS["date"])
            .otherwise(_KINDS["text"])
        )

    width = len(LANDING_FIELDS)
    kinds = F.array_join(F.transform(F.slice("_fields", 1, width), kind), "")
    kinds = F.rpad(F.when(_is_data_line(), kinds).otherwise(""), width, _KINDS["none"])
    patterns = _with_fields(lines).groupBy("file_name", kinds.alias("kinds")).agg(F.count(F.lit(1)).alias("n"))

    columns = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name")) for i, c in enumerate(LANDING_FIELDS)])
    cells = patterns.select("file_name", "n", "kinds", F.explode(columns).alias("c")).select(
        "file_name", "c.*", "n", F.col("kinds").substr(F.col("c.position"), F.lit(1)).alias("kind")
    )
    count = lambda *names: F.sum(F.when(F.col("kind").isin(*[_KINDS[k] for k in names]), F.col("n")).otherwise(0))
    counts = cells.groupBy("file_name", "position", "column_name").agg(
        count("int", "bigint", "number", "date", "text").alias("non_null"),
        count("int").alias("_ints"),
        count("int", "bigint").alias("integers"),
        count("int", "bigint", "number").alias("numbers"),
        count("date").alias("dates"),
    )
    fits = lambda c: (F.col("non_null") > 0) & (F.col(c) == F.col("non_null"))
    inferred = (
        F.when(fits("_ints"), "int").when(fits("integers"), "bigint").when(fits("numbers"), "double")
        .when(fits("dates"), "date").otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred).drop("_ints")


def write_routed(routed: DataFrame, landing_dir: str, quarantine_dir: str, mode: str = "errorifexists") -> None:
    """Write accepted lines, typed, and quarantined lines with text and reason.

    Two writes, each re-running the (deterministic, map-only) validation:
    cheaper at scale than caching every routed line between them.
    """
    accepted = routed.where(F.col("status") == "accepted").drop("status", "reason", "line")
    accepted.write.mode(mode).parquet(landing_dir)
    quarantined = routed.where(F.col("status") == "quarantined").select(
        *[c for c in routed.columns if c not in LANDING_FIELDS and c != "status"]
    )
    quarantined.write.mode(mode).parquet(quarantine_dir)


def read_landing_text(
    spark: SparkSession, paths: list[str] | str, with_file_time: bool = False, numbered: bool = True
) -> DataFrame:
    """Read landing files as lines: file_name, line_no (1-based) and line.

    One scan covers every file and keeps each line's file (and, with
    ``with_file_time``, the file's modification time). Line numbers are
    computed per file split rather than per file, so a large file is never
    funnelled through one task: each split's line count gives the offset of
    the splits after it (a small table), and lines are numbered inside
    their split in read order. Without ``numbered`` there is no line_no, and
    the text is read just once.
    """
    from pyspark.sql import Window

    paths = [paths] if isinstance(paths, str) else list(paths)
    # Split at line feeds only, so a carriage return stays part of its line.
    raw = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    extra = ["file_time"] if with_file_time else []
    if not numbered:
        return raw.select("file_name", "line", *extra)
    per_block = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_lines"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "file_name", "_block", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("file_name", "_block").orderBy("_pos")
    return raw.join(offsets, ["file_name", "_block"]).select(
        "file_name",
        (F.col("_offset") + F.row_number().over(within)).cast("bigint").alias("line_no"),
        "line",
        *extra,
    )


def read_tsv(spark: SparkSession, paths: list[str] | str, schema=None) -> DataFrame:
    """Headed TSV reader for well-formed files (Spark's CSV source).

    With a schema no inference pass is needed. Quotes are ordinary
    characters, short rows are padded with NULL and long rows truncated.
    Use ``read_landing_text`` with ``parse_lines`` for dirty deliveries.
    """
    from stargaze.schema import landing_schema

    reader = spark.read.option("sep", "\t").option("header", True).option("quote", "\u0000")
    reader = reader.option("mode", "PERMISSIVE").schema(schema or landing_schema())
    return reader.csv([paths] if isinstance(paths, str) else list(paths))
