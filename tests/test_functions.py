"""Column expressions on small hand-made rows, odd rows included."""

from __future__ import annotations

import datetime as dt


from stargaze.functions.columns import binary_label, is_missing, strict_integer
from stargaze.functions.dates import calendar_columns, parse_review_date
from stargaze.functions.keys import key_bucket
from stargaze.functions.text import strip_non_ascii, word_count, word_tokens
from stargaze.operators.cleaning import drop_missing
from stargaze.operators.features import whitespace_tokens_column, word_tokens_column


def _one(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_non_ascii(spark):
    df = _one(spark, ["café 😀 ok", "日本語", "", None, "plain <br /> text"])
    got = [r[0] for r in df.select(strip_non_ascii("s")).collect()]
    assert got == ["caf  ok", "", None, None, "plain <br /> text"]


def test_strip_non_ascii_matches_python_ascii_codec(spark):
    samples = ["naïve résumé", "tab\there", "ÄÖÜ ß", "x​y", "emoji 🎉🎉", "~!@#$%^&*()"]
    got = [r[0] for r in _one(spark, samples).select(strip_non_ascii("s")).collect()]
    assert got == [s.encode("ascii", "ignore").decode("ascii") for s in samples]


def test_word_count_counts_pieces_between_single_spaces(spark):
    df = _one(spark, ["a  b", " a ", "", "a\nb", None, "one two three"])
    got = [r[0] for r in df.select(word_count("s")).collect()]
    assert got == [3, 3, 1, 1, None, 3]


def test_review_date_must_be_exact_and_real(spark):
    values = ["2015-08-29", "2015-02-30", "oops", "08/29/2015", "2016-4-7", " 2013-05-06", "", None, "2016-02-29"]
    got = [r[0] for r in _one(spark, values).select(parse_review_date("s")).collect()]
    assert got == [dt.date(2015, 8, 29), None, None, None, None, None, None, None, dt.date(2016, 2, 29)]


def test_calendar_columns(spark):
    df = _one(spark, ["2015-08-29", "2015-08-31", "bad"]).withColumns(calendar_columns("s"))
    rows = [r.asDict() for r in df.collect()]
    assert rows[0]["review_dayofweek"] == "Sat" and rows[0]["review_weekend"] == 1.0
    assert rows[0]["review_yearmonth"] == "2015-08" and rows[0]["review_month"] == 8
    assert rows[1]["review_dayofweek"] == "Mon" and rows[1]["review_weekend"] == 0.0
    assert rows[2]["review_year"] is None and rows[2]["review_weekend"] == 0.0


def test_binary_label_and_strict_integers(spark):
    df = spark.createDataFrame([(5, "5"), (4, "-12"), (3, "5.0"), (None, " 4"), (1, "99999999999")], "r int, t string")
    got = df.select(binary_label("r"), strict_integer("t", "int")).collect()
    assert [tuple(r) for r in got] == [(1.0, 5), (1.0, -12), (0.0, None), (0.0, None), (0.0, None)]


def test_missing_values_are_typed(spark):
    df = spark.createDataFrame([("NaN", float("nan")), ("", 1.0), (None, None)], "t string, x double")
    got = df.select(is_missing(df, "t"), is_missing(df, "x")).collect()
    assert [tuple(r) for r in got] == [(False, True), (False, False), (True, True)]


def test_drop_missing_keeps_empty_text_and_nan_string(spark):
    df = spark.createDataFrame(
        [(1, "NaN"), (2, ""), (None, "x"), (3, None), (4, "   ")], "star_rating int, review_body string"
    )
    assert drop_missing(df).count() == 3


def test_word_tokens(spark):
    df = _one(spark, ["Don't buy_it, 2XL!<br />", "", None, "ÉCOLE Ünïcode ok"], "review_body string")
    by_sql = [r[0] for r in df.select(word_tokens("review_body")).collect()]
    by_ml = [r["tokens"] for r in word_tokens_column(df).collect()]
    assert by_sql == by_ml == [["don", "t", "buy_it", "2xl", "br"], [], [], ["cole", "ncode", "ok"]]


def test_whitespace_tokens(spark):
    df = _one(spark, [" A\tb  ", "", "x\r\ny", "   "], "review_body string")
    got = [r["tokens"] for r in whitespace_tokens_column(df).collect()]
    assert got == [["", "a", "b"], [""], ["x", "", "y"], []]


def test_key_bucket_is_the_md5_prefix(spark):
    df = spark.createDataFrame([("0",), ("1",), ("2",)], "k string")
    got = [r[0] for r in df.select(key_bucket("k", "split")).collect()]
    assert got == [3645766817, 3708983644, 151363207]
    assert all(0 <= b < 2**32 for b in got)
