"""Approximate nearest neighbours over learned partitions.

A sample's neighbour graph is cut into balanced parts with few links between
them. A small classifier learns which part a vector belongs to and places all
rows. A query is compared with the rows of its most probable parts only; how
many it needs is measured on the sample. Scores are exact.

A sample of bounded size can tell some hundred parts apart. Larger tables need
more, so each part is cut again in the same way, by a sample of its own; these
second cuts are learned by as many tasks as there are parts.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stargaze.sources.storage import checkpointed, stored
from stargaze.sources.tables import read_table

#: Vectors that graph, classifier and number of probes are fitted on, at most.
SAMPLE = 10_000
GRAPH_LINKS = 10
#: Share of true neighbours that the probed parts must hold in the sample.
TARGET_RECALL = 0.97
#: Rows and queries compared in one task at a time.
BLOCK_ROWS = 20_000
BLOCK_QUERIES = 5_000


def top_matches(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Indexes of the ``k`` rows with the largest inner product, for each query."""
    found = np.empty((len(queries), k), int)
    for at in range(0, len(queries), 200):  # a few rows at a time, to need little memory
        scores = queries[at : at + 200] @ rows.T
        found[at : at + 200] = np.argpartition(scores, len(rows) - k, axis=1)[:, len(rows) - k :]
    return found


def partition_graph(links: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 30) -> np.ndarray:
    """Part of each node, such that parts are nearly equal and few links cross.

    ``links[i]`` are the neighbours of node ``i``. Starts from halving the
    vectors along random directions; then nodes move to the part that holds
    most of their neighbours, best gains first, while it has room.
    """
    random = np.random.default_rng(4)
    n = len(links)
    part = np.zeros(n, int)
    groups = [np.arange(n)]
    while len(groups) < parts:
        largest = groups.pop(int(np.argmax([len(g) for g in groups])))
        order = largest[np.argsort(vectors[largest] @ random.normal(size=vectors.shape[1]), kind="stable")]
        groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, group in enumerate(groups):
        part[group] = k
    room = math.ceil(1.1 * n / parts)
    source = np.repeat(np.arange(n), links.shape[1])
    target = links.reshape(-1)
    for _ in range(rounds):
        near = np.zeros((n, parts))
        np.add.at(near, (source, part[target]), 1)
        np.add.at(near, (target, part[source]), 1)
        wanted = near.argmax(axis=1)
        gain = near[np.arange(n), wanted] - near[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable"):
            if gain[node] <= 0:
                break
            if random.random() < 0.5 and size[wanted[node]] < room:
                size[part[node]] -= 1
                size[wanted[node]] += 1
                part[node] = wanted[node]
                moved += 1
        if moved < n / 1000:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A linear classifier of vectors into parts, and how many parts to probe."""

    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` most probable parts of each vector, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.argsort(-(np.c_[unit, np.ones(len(unit))] @ self.weights), axis=1, kind="stable")[:, :k]


def _train(vectors: np.ndarray, part: np.ndarray, parts: int, steps: int = 300) -> np.ndarray:
    """Weights of a softmax classifier, by Adam on the whole sample."""
    x = np.c_[vectors, np.ones(len(vectors))]
    truth = np.eye(parts)[part]
    weights = np.zeros((x.shape[1], parts))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = x @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = x.T @ (chance - truth) / len(x) + 1e-5 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return weights


def fit_router(sample: np.ndarray, parts: int, k: int = 20, target_recall: float = TARGET_RECALL) -> Router:
    """Learn parts from a sample and probe enough of them to find its neighbours."""
    parts = max(1, min(parts, len(sample) // (4 * GRAPH_LINKS)))
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    links = top_matches(unit, unit, GRAPH_LINKS + 1)
    weights = _train(unit, partition_graph(links, unit, parts), parts)
    router = Router(weights, parts)
    place = router.ranked(sample, 1)[:, 0]
    tested = sample[:: max(1, len(sample) // 1000)]
    true = place[top_matches(tested, sample, min(k + 1, len(sample)))]
    order = router.ranked(tested, parts)
    # For each true neighbour, how many parts are probed before it is found.
    depth = (order[:, None, :] == true[:, :, None]).argmax(axis=2)
    recall = np.array([(depth < probes).mean() for probes in range(1, parts + 1)])
    return Router(weights, int(np.argmax(recall >= target_recall)) + 1)


@dataclass(frozen=True)
class Index:
    """Parts on one or two levels; ``cells`` are the parts of the lowest one."""

    top: Router
    below: dict[int, Router]
    #: Cells that any part of the first level can have.
    width: int

    def _within(self, part: int) -> Router:
        return self.below.get(part, Router(np.zeros((len(self.top.weights), 1)), 1))

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector."""
        parts = self.top.ranked(vectors, 1)[:, 0]
        cells = parts * self.width
        for part in np.unique(parts):
            inside = parts == part
            cells[inside] += self._within(part).ranked(vectors[inside], 1)[:, 0]
        return cells

    def probe(self, vectors: np.ndarray, rows: dict[int, int], k: int) -> list[list[int]]:
        """The most probable cells of each vector, and more until they hold over ``k`` of ``rows``."""
        parts = self.top.ranked(vectors, self.top.weights.shape[1])
        wanted: list[list[int]] = [[] for _ in vectors]
        for rank in range(parts.shape[1]):
            # Parts beyond the usual number are only asked for what is still missing.
            usual = rank < self.top.probes
            asking = np.array([usual or sum(rows.get(c, 0) for c in cells) <= k for cells in wanted], bool)
            for part in np.unique(parts[asking, rank]):
                inside = np.flatnonzero(asking & (parts[:, rank] == part))
                router = self._within(part)
                order = router.ranked(vectors[inside], router.weights.shape[1])
                for query, cells in zip(inside, order + part * self.width, strict=True):
                    wanted[query] += cells[: router.probes].tolist() if usual else cells.tolist()
            if not usual and not asking.any():
                break
        return wanted


def _vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def fit_index(usable: DataFrame, size: int, total: int, parts: int, k: int, sample: int) -> Index:
    """Cut ``usable`` vectors into about ``parts`` cells, on two levels where one sample can't tell so many apart."""
    most = max(1, sample // (4 * GRAPH_LINKS))
    chosen = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("values").toArrow()
    vectors = _vectors(chosen.column("values"), size)
    if parts <= most:
        return Index(fit_router(vectors, parts, k), {}, 1)
    first = min(most, math.ceil(math.sqrt(parts)))
    second = min(most, math.ceil(parts / first))
    recall = math.sqrt(TARGET_RECALL)  # on each level
    top = fit_router(vectors, first, k, recall)

    def learn(part: pd.DataFrame) -> pd.DataFrame:
        router = fit_router(np.stack(part["values"]), second, k, recall)
        return pd.DataFrame({"part": part["part"].iloc[:1], "router": [pickle.dumps((router.weights, router.probes))]})

    part = F.pandas_udf(lambda v: pd.Series(top.ranked(np.stack(v), 1)[:, 0]), "int")
    # About one sample per part; parts of several times the usual size are cut down to it by the limit.
    share = min(1.0, sample * first / total)
    some = usable.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20)).withColumn("part", part("values"))
    order = Window.partitionBy("part").orderBy(F.xxhash64("vec_id"), "vec_id")
    some = some.withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample)
    learned = some.select("part", "values").groupBy("part").applyInPandas(learn, "part int, router binary").collect()
    return Index(top, {row["part"]: Router(*pickle.loads(row["router"])) for row in learned}, second)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, parts: int | None = None, sample: int = SAMPLE
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    ``vectors`` has columns vec_id and embedding; ``is_query`` is a condition.
    Returns query_id, rank (from 1), vec_id and score, ties to the smaller
    vec_id. A row is no neighbour of its own id. Vectors that are null, zero,
    or hold a null or non-finite value take no part, nor do those whose
    length differs from most. Repeated rows count once, and an empty table
    gives an empty result. ``parts`` defaults to a quarter of the root of the
    number of rows, so that parts and their number grow alike. They are learned
    on ``sample`` vectors, and on as many from each part where there are two
    levels.
    """
    spark = vectors.sparkSession
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("values"), is_query.alias("query"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("values", lambda x: x != 0))
    )
    usable = checkpointed(usable.distinct())
    lengths = usable.groupBy(F.size("values").alias("d")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "d").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size, total = lengths[0]
    usable = usable.where(F.size("values") == size)
    index = fit_index(usable, size, total, parts or max(1, round(math.sqrt(total) / 4)), k, sample)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = pa.array(index.place(_vectors(batch.column("values"), size)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "part"])

    rows = checkpointed(usable.mapInArrow(place, T.StructType([*usable.schema, T.StructField("part", T.IntegerType())])))
    held = {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = index.probe(_vectors(batch.column("values"), size), held, k)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=[*batch.schema.names, "parts"]
                )

    asked = rows.where("query").select("vec_id", "values")
    probed = asked.mapInArrow(probe, T.StructType([*asked.schema, T.StructField("parts", T.ArrayType(T.IntegerType()))]))
    queries = stored(probed.select(F.explode("parts").alias("part"), "vec_id", "values"), "queries")
    # Parts of any size are cut into blocks; the table of their numbers has one row per part.
    blocks = lambda frame, most, name: frame.groupBy("part").agg((1 + F.floor(F.count("*") / most)).cast("int").alias(name))
    counts = stored(blocks(rows, BLOCK_ROWS, "row_blocks").join(blocks(queries, BLOCK_QUERIES, "query_blocks"), "part"), "part-blocks")
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")
    other = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    columns = ["part", "vec_id", "values", "row_block", "query_block"]
    rows = rows.join(counts, "part").withColumn("row_block", own("row_blocks")).withColumn("query_block", other("query_blocks"))
    queries = queries.join(counts, "part").withColumn("query_block", own("query_blocks")).withColumn("row_block", other("row_blocks"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})]
        if left.empty or right.empty:
            return found[0]
        data, ids = np.stack(right["values"]), right["vec_id"].to_numpy()
        wanted, own = np.stack(left["values"]), left["vec_id"].to_numpy()
        for at in range(0, len(own), 100):  # a few queries at a time, to need little memory
            some = wanted[at : at + 100]
            rough = some @ data.T
            rough[own[at : at + 100, None] == ids] = -np.inf
            margin = 1e-9 * (1 + np.abs(some).sum(axis=1, keepdims=True) * np.abs(data).max())
            last = np.partition(rough, -k, axis=1)[:, -k, None] if len(ids) > k else np.full((len(some), 1), -np.inf)
            query, near = np.nonzero((rough >= last - margin) & (rough > -np.inf))
            # Equal vectors get equal scores this way, which a matrix product doesn't promise.
            steps = range(0, len(near), 50_000)
            exact = np.concatenate([np.empty(0), *((data[near[i : i + 50_000]] * some[query[i : i + 50_000]]).sum(axis=1) for i in steps)])
            order = np.lexsort((ids[near], -exact, query))
            query, near, exact = query[order], near[order], exact[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append(pd.DataFrame({"query_id": own[at + query[best]], "vec_id": ids[near[best]], "score": exact[best]}))
        return pd.concat(found, ignore_index=True)

    keys = ["part", "row_block", "query_block"]
    matches = (
        queries.select(columns).groupBy(*keys).cogroup(rows.select(columns).groupBy(*keys))
        .applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
