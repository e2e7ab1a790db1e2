"""Landing-line parsing, validation and reading landing files from text."""

from __future__ import annotations

import os
import tempfile

from stargaze.schema import LANDING_FIELDS
from stargaze.sources import landing

HEADER = "\t".join(LANDING_FIELDS)
# A made-up review line with all 15 fields.
GOOD = ["US", "123", "RABC", "PR1", "456", "Title", "Apparel", "5", "1", "2", "N", "Y", "Head", "Body text", "2015-08-29"]


def _lines(spark, texts):
    return spark.createDataFrame(
        [("landing/a.tsv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no bigint, line string"
    )


def _line(**changes):
    fields = list(GOOD)
    for k, v in changes.items():
        fields[LANDING_FIELDS.index(k)] = v
    return "\t".join(fields)


def test_headed_reader_pads_truncates_and_types(spark):
    texts = [
        "﻿" + HEADER,
        _line(),
        "\t".join(GOOD[:10]),
        _line() + "\textra\tfields",
        "",
        _line(star_rating="5.0", total_votes=" 4", customer_id="-7"),
        _line(review_body='"unclosed quote', review_date="NA") + "\r",
        HEADER,
    ]
    rows = {r["line_no"]: r for r in landing.parse_lines(_lines(spark, texts)).collect()}
    assert sorted(rows) == [2, 3, 4, 6, 7]
    assert rows[2]["star_rating"] == 5 and rows[2]["review_date"] == "2015-08-29"
    assert rows[3]["total_votes"] == 2 and rows[3]["vine"] is None and rows[3]["review_date"] is None
    assert rows[4]["review_date"] == "2015-08-29"
    assert rows[6]["star_rating"] is None and rows[6]["total_votes"] is None and rows[6]["customer_id"] == -7
    assert rows[7]["review_body"] == '"unclosed quote' and rows[7]["review_date"] == "NA"


def test_lenient_reader_skips_long_lines_and_reads_null_tokens(spark):
    texts = [
        _line(),
        _line() + "\textra",
        _line(vine="NA", verified_purchase="\\N", review_headline="null", product_title=""),
        "\t".join(GOOD[:3]),
    ]
    rows = {r["line_no"]: r for r in landing.parse_lines_skip_bad(_lines(spark, texts)).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[3]["vine"] is None and rows[3]["verified_purchase"] == "\\N"
    assert rows[3]["review_headline"] is None and rows[3]["product_title"] is None
    assert rows[4]["review_id"] == "RABC" and rows[4]["product_id"] is None


def test_validation_names_the_first_broken_rule(spark):
    texts = [
        HEADER,
        _line(),
        "",
        "\t".join(GOOD[:14]),
        _line(star_rating="N/A", review_date="bad"),
        _line(star_rating="6"),
        _line(star_rating=" 4"),
        _line(review_date="2015-02-30"),
        _line(review_body="\\N"),
        "\r",
    ]
    rows = {r["line_no"]: (r["status"], r["reason"]) for r in landing.validate_lines(_lines(spark, texts)).collect()}
    assert rows == {
        2: ("accepted", None),
        3: ("quarantined", "empty"),
        4: ("quarantined", "field_count"),
        5: ("quarantined", "missing_required"),
        6: ("quarantined", "bad_rating"),
        7: ("quarantined", "bad_rating"),
        8: ("quarantined", "bad_date"),
        9: ("quarantined", "missing_required"),
        10: ("quarantined", "empty"),
    }


def test_routed_lines_are_written_to_two_places(spark):
    texts = [HEADER, _line(), _line(star_rating="0")]
    root = tempfile.mkdtemp(prefix="routed-")
    routed = landing.validate_lines(_lines(spark, texts))
    landing.write_routed(routed, f"{root}/accepted", f"{root}/quarantine")
    accepted = spark.read.parquet(f"{root}/accepted").collect()
    quarantined = spark.read.parquet(f"{root}/quarantine").collect()
    assert [r["star_rating"] for r in accepted] == [5]
    assert [(r["reason"], r["line"]) for r in quarantined] == [("bad_rating", texts[2])]


def test_landing_files_read_as_numbered_lines(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/landing_lines.parquet").collect()
    folder = tempfile.mkdtemp(prefix="landing-text-")
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    paths = []
    for name, rows in by_file.items():
        path = os.path.join(folder, os.path.basename(name))
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(text for _, text in sorted(rows)) + "\n")
        paths.append(path)
    got = landing.read_landing_text(spark, paths).collect()
    want = {(os.path.basename(n), no, text) for n, rows in by_file.items() for no, text in rows}
    assert {(os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in got} == want
