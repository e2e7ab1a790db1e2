"""Secret scanning of versioned texts with an incremental blob ledger.

Every version of every path is addressed by the SHA-256 of its text. A
ledger table remembers which (blob, rule version) pairs were scanned and what
they held. A run scans only pairs that the ledger lacks, appends them, and
joins the findings back to every path that ever held the blob. Copies of a
text are thus scanned once, and a new or changed rule rescans the blobs with
that rule alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.sources.storage import new_location, stored
from stargaze.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret: matches of ``pattern`` whose ``group`` is long enough.

    Matches are leftmost and do not overlap; those that are too short are
    dropped after matching. Raise ``version`` whenever the rule changes.
    """

    kind: str
    pattern: str
    min_length: int
    group: int = 0
    ignore_case: bool = False
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGNED = Rule(
    "assign",
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    min_length=6,
    group=2,
    ignore_case=True,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]+", min_length=20)
HEX_KEY = Rule("hex", r"[0-9a-f]{24,}", min_length=24)
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", min_length=1)
RULES = (ASSIGNED, ACCESS_KEY, HEX_KEY, PRIVATE_KEY)
#: Kinds whose spans a scan always reports in full, whatever other rules add.
BASE_KINDS = ("assign", "access", "hex")

LEDGER_SCHEMA = (
    "blob string, rules array<string>, "
    "findings array<struct<start: bigint, rank: int, kind: string, `end`: bigint, rule: string>>"
)


def find_secrets(text: str, rules: Sequence[tuple[int, Rule, re.Pattern]]) -> list[dict]:
    """Findings of compiled rules in one text; offsets count code points."""
    return [
        {"start": m.start(), "rank": rank, "kind": rule.kind, "end": m.end(), "rule": rule.key}
        for rank, rule, pattern in rules
        for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.min_length
    ]


def _scanner(rules: Sequence[Rule], schema: pa.Schema):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [
            (rank, rule, re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.ignore_case else 0)))
            for rank, rule in enumerate(rules)
        ]
        for batch in batches:
            wanted = batch.column("rules").to_pylist()
            findings = [
                find_secrets(text.as_py(), [c for c in compiled if c[1].key in keys])
                for text, keys in zip(batch.column("text"), wanted, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), pa.array(wanted, schema.field(1).type), pa.array(findings, schema.field(2).type)],
                schema=schema,
            )

    return scan


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """Scanned pairs so far; empty where no ledger was written yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(
    versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Findings of every row of ``versions`` (one historical version of a path each).

    Appends to the table at ``ledger`` what it lacked. Returns the columns of
    ``versions`` other than ``text``, with ``blob`` (SHA-256 of the text) and
    ``findings`` (by start, then rule order), which replace columns of these
    names. A null text counts as empty; repeated rows are all returned, and an
    empty table gives none. Pairs that several runs recorded count once.
    """
    spark = versions.sparkSession
    versions = versions.drop(*{"blob", "findings"} - {text})
    blob, findings = "__blob", "__findings"
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.withColumn(blob, F.sha2(content, 256)).drop(text)
    keys = F.array(*[F.lit(rule.key) for rule in rules])

    known = read_ledger(spark, ledger).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("known")
    )
    unseen = (
        addressed.select(F.col(blob).alias("blob")).distinct()
        .join(known, "blob", "left")
        .select("blob", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    # Of known size: a small set of unseen blobs filters the texts before they move.
    unseen = stored(unseen, "unseen-blobs")
    texts = (
        versions.select(F.sha2(content, 256).alias("blob"), content.alias("text"))
        .dropDuplicates(["blob"])
        .join(unseen.select("blob"), "blob", "left_semi")
        .join(unseen, "blob")
    )
    empty = spark.createDataFrame([], LEDGER_SCHEMA)
    scan = _scanner(rules, empty.toArrow().schema)
    texts.mapInArrow(scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    found = (
        read_ledger(spark, ledger).groupBy("blob")
        .agg(F.flatten(F.collect_list("findings")).alias("all"))
        .select("blob", F.array_sort(F.filter("all", lambda f: F.array_contains(keys, f["rule"]))).alias("all"))
        .select(F.col("blob").alias(blob), F.filter("all", _first_of_its_kind).alias(findings))
    )
    # Written first, so that a blob with very many paths can be split over tasks in the join.
    return addressed.join(stored(found, "blob-findings"), blob).withColumnsRenamed({blob: "blob", findings: "findings"})


def _first_of_its_kind(finding, at):
    """Whether a sorted finding differs from the one before it."""
    return (at == 0) | (finding != F.get("all", at - 1))


def joined_spans(findings, kinds: Sequence[str] | None = None):
    """``kind:start:end`` of the findings, comma-joined in their order."""
    kept = F.filter(findings, lambda f: f["kind"].isin(*kinds)) if kinds else findings
    return F.array_join(
        F.transform(kept, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ","
    )


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts per kind and all spans."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = scan_versions(documents, new_location(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined_spans(F.col("findings"), BASE_KINDS), 256).alias("base_sha256"),
        joined_spans(F.col("findings")).alias("spans"),
    )
