"""Neighbour search, site lines and the corpus stages on small tables."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stargaze.llm import neighbours, site_lines


def exact_neighbours(ids, vectors, query, k):
    scores = (vectors * vectors[ids == query][0]).sum(axis=1)
    order = np.lexsort((ids, -scores))
    return [int(ids[i]) for i in order if ids[i] != query][:k]


@pytest.mark.parametrize("parts, sample", [(8, 10_000), (30, 600)])
def test_recall_of_the_neighbour_search(spark, medium_dir, parts, sample):
    table = spark.read.parquet(f"{medium_dir}/../sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, parts=parts, sample=sample).toPandas()
    assert sorted(found["query_id"].unique()) == [i for i in sorted(ids) if i % 20 == 0]
    shared = [
        len(set(group["vec_id"]) & set(exact_neighbours(ids, vectors, query, 20))) for query, group in found.groupby("query_id")
    ]
    assert np.mean(shared) / 20 >= 0.9


def test_odd_vectors_and_ties(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1.0, 0.0]] * 30 + [None, [], [0.0, 0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [2.0, 1.0], [-1.0, 0.5]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>").withColumn("score", F.lit("own"))
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5)
    rows = [tuple(r) for r in found.where("query_id = 20").orderBy("rank").collect()]
    assert rows == [(20, 1, 37, 2.0), (20, 2, 0, 1.0), (20, 3, 1, 1.0), (20, 4, 2, 1.0), (20, 5, 3, 1.0)]
    assert {r["query_id"] for r in found.collect()} == {0, 20}
    assert neighbours.nearest_neighbours(table.where("vec_id > 29 AND vec_id < 36"), F.lit(True)).count() == 0


def test_repeated_vectors_take_no_places(spark):
    random = np.random.default_rng(5)
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(random.normal(size=(60, 4)))]
    copies = spark.createDataFrame(rows + [row for row in rows if row[0] % 3 == 0] * 9, "vec_id bigint, embedding array<double>")
    find = lambda table: sorted(map(tuple, neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, sample=80, parts=4).collect()))
    found = find(copies)
    assert found == find(spark.createDataFrame(rows, copies.schema)) and len(found) == 3 * 20


def test_queries_in_small_parts_look_further():
    top = neighbours.Router(np.array([[1.0, 0, -1], [0, 1, 0], [0, 0, 0]]), 1)
    index = neighbours.Index(top, {}, 1)
    vectors = np.array([[1.0, 0.1], [0.1, 1.0]])
    assert index.place(vectors).tolist() == [0, 1]
    assert index.probe(vectors, {0: 3, 1: 30, 2: 5}, 20) == [[0, 1], [1]]
    assert index.probe(vectors, {0: 3, 1: 4, 2: 5}, 20) == [[0, 1, 2], [1, 0, 2]]


def test_broken_pages_take_no_longer(spark):
    """Made-up pages of unclosed tags and comments: time grows with their length, not its square."""
    broken = ["<!-- x " * 300_000, "text <!- " * 200_000, "<p" * 1_000_000, "<script " * 200_000, "a < b <head " * 200_000 + "> end"]
    start = time.perf_counter()
    lines = spark.createDataFrame([(page,) for page in broken], "html string").select(site_lines.page_lines(F.col("html"))).collect()
    assert len(lines) == len(broken) and time.perf_counter() - start < 60


def test_lines_on_a_large_share_of_a_site_go(spark):
    pages = [(i, "a", [f"own {i}", "menu", "menu", None, "rare" if i < 2 else f"x{i}"]) for i in range(20)]
    pages += [(20, "b", ["menu"]), (21, "b", ["menu"]), (22, None, ["menu"]), (23, "a", None), (24, "a", [])]
    frame = spark.createDataFrame(pages, "page_id bigint, host string, lines array<string>").withColumn("n_dropped", F.lit("own"))
    found = {r["page_id"]: r for r in site_lines.drop_site_lines(frame).collect()}
    assert found[0]["lines"] == ["own 0", None, "rare"] and found[0]["n_dropped"] == 2
    assert all(found[i]["lines"] == ["menu"] for i in (20, 21, 22))
    assert found[23]["lines"] is None and found[24]["lines"] == [] and len(found) == 25


def test_visible_lines_of_a_page(spark):
    html = "<head><title>t</title></head><!-- x --><P class='a'>One <b>two</b>\n three</p><script>if (a<b) p()</script><li>4<br/>5"
    row = spark.createDataFrame([(html,), (None,)], "html string").select(site_lines.page_lines(F.col("html"))).collect()
    assert row[0][0] == ["One two three", "4", "5"] and row[1][0] is None


def test_stages_keep_clean_documents_and_the_columns(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, medium_dir)
        assert kept.columns[: len(docs.columns)] == docs.columns
        if name != "mixing":
            assert kept.count() >= 0.9 * docs.count(), name


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_where_no_language_is_known(spark, lang):
    docs = spark.createDataFrame([(1, "some text", lang), (2, "日本", lang), (3, "12 ...", lang), (4, None, lang)], "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_on_odd_rows(spark, odd_dir, stage):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    docs = docs.union(docs.limit(5)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumns({c: F.lit("own") for c in ("score", "leaks", "size", "copies", "component_id", "text_size")})
    kept = stage(spark, docs, odd_dir)
    assert kept.where("score <> 'own' OR copies <> 'own'").count() == 0
    assert stage(spark, docs.where("false"), odd_dir).count() == 0
