"""Hard negatives for contrastive training, from lists shared by clusters of anchors.

Anchors are clustered by direction. The angle between a row and a cluster's
centre, less the cluster's radius, bounds the inner product of that row with
every anchor of the cluster. Rows are sorted by this bound once per cluster,
and every anchor walks the shared list from the top until no row further down
can enter its result. Results are therefore exact.

The list is walked in two passes. The first takes its top; what each anchor
has found by then tells how far down the second must go, and rows beyond that
never move. Clusters and lists are cut into blocks of bounded size, so that
neither a large cluster nor a flat list ends up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

#: Anchors per cluster aimed at, and the largest number of clusters.
CLUSTER_ANCHORS = 1_000
MAX_CLUSTERS = 256
#: Share of the rows in the top of a list. It affects the cost, not the result.
TOP_SHARE = 0.05
#: Rows that the position of that top is estimated from, about.
SAMPLED_ROWS = 4_096
#: Requests and rows compared in one task at a time.
BLOCK_REQUESTS = 4_096
BLOCK_ROWS = 32_768
#: Rounding errors of the angles stay far below this share of a bound.
SLACK = 1e-6
LOWEST = -(1 << 63)
HIGHEST = (1 << 63) - 1


@dataclass(frozen=True)
class Clusters:
    """Unit centres of the anchors' clusters and the widest angle in each."""

    centres: np.ndarray
    radii: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cluster of each vector and its angle to the centre."""
        angles = self._angles(vectors)
        return angles.argmin(axis=1), angles.min(axis=1)

    def bounds(self, vectors: np.ndarray) -> np.ndarray:
        """Largest possible inner product of each vector with a unit vector of each cluster."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        return length * (np.cos(np.maximum(self._angles(vectors) - self.radii, 0)) + SLACK)

    def _angles(self, vectors: np.ndarray) -> np.ndarray:
        length = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
        return np.arccos(np.clip(vectors / length @ self.centres.T, -1, 1))


def _stack(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.empty((0, 1), np.int64)


def cluster_anchors(anchors: DataFrame, clusters: int) -> tuple[DataFrame, Clusters]:
    """``anchors`` with their ``cluster``, and the clusters; zero vectors join any."""
    directed = anchors.where(F.exists("vector", lambda x: x != 0))
    size = len(anchors.first()["vector"])
    centres = np.eye(1, size)
    if not directed.isEmpty():
        points = directed.select(array_to_vector(F.transform("vector", lambda x: x.cast("double"))).alias("features"))
        model = KMeans(k=clusters, distanceMeasure="cosine", initSteps=1, maxIter=10, seed=11).fit(points)
        centres = np.array(model.clusterCenters())
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    flat = Clusters(centres, np.zeros(len(centres)))

    @F.pandas_udf("cluster int, angle double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        cluster, angle = flat.nearest(_stack(vectors))
        return pd.DataFrame({"cluster": cluster, "angle": angle})

    placed = stored(anchors.withColumn("place", place("vector")).select("*", "place.*").drop("place"), "anchors")
    radii = np.zeros(len(centres))
    for row in placed.groupBy("cluster").agg(F.max("angle").alias("radius")).collect():
        radii[row["cluster"]] = row["radius"]
    return placed.drop("angle"), Clusters(centres, radii)


def _walk(requests: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The first ``k`` rows for each request, which walks them in order of their bounds."""
    rows = rows.sort_values("bound", ascending=False, kind="stable")
    vectors, ids, labels, bounds = _stack(rows["vector"]), *(rows[c].to_numpy() for c in ("id", "label", "bound"))
    wanted, own, label, high = _stack(requests["vector"]), *(requests[c].to_numpy() for c in ("anchor_id", "label", "high"))
    need = requests["need"].to_numpy().copy()
    if np.abs(vectors).max(initial=0) * float(np.abs(wanted).max(initial=0)) * wanted.shape[1] < 1 << 53:
        vectors, wanted = vectors.astype(float), wanted.astype(float)  # faster, and still exact
    length = np.linalg.norm(wanted.astype(float), axis=1)
    request, found, score = np.empty(0, int), np.empty(0, np.int64), np.empty(0, np.int64)
    at, step = 0, 64
    while at < len(ids):
        going = np.flatnonzero(length * bounds[at] >= need)
        if not len(going):
            break
        upto = slice(at, at + step)
        scores = wanted[going] @ vectors[upto].T
        fits = (scores >= need[going, None]) & (scores <= high[going, None]) & (ids[upto] != own[going, None])
        fits &= (labels[upto] == label[going, None]) == same_label
        row, column = np.nonzero(fits)
        request = np.r_[request, going[row]]
        found = np.r_[found, ids[upto][column]]
        score = np.r_[score, scores[row, column].astype(np.int64)]
        order = np.lexsort((found, -score, request))
        request, found, score = request[order], found[order], score[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        need[request[rank == k - 1]] = score[rank == k - 1]
        request, found, score = request[rank < k], found[rank < k], score[rank < k]
        at, step = at + step, min(2 * step, 1024)
    return pd.DataFrame(
        {"anchor_id": own[request], "slot": requests["slot"].to_numpy()[request], "id": found, "score": score}
    )


def first_matches(
    requests: DataFrame, rows: DataFrame, clusters: Clusters, k: int, same_label: bool, total: int
) -> DataFrame:
    """(anchor_id, slot, id, score, rank): the first ``k`` of ``rows`` for every request.

    ``requests`` holds anchor_id, slot, label, vector, cluster, low and high:
    wanted are rows of the same label, or of others, whose inner product with
    the anchor lies from low to high. Higher ones come first, ties by smaller
    id. ``rows`` holds ``total`` rows of id, label and vector.
    """
    count = len(clusters.centres)
    sizes = {r["cluster"]: r["count"] for r in requests.groupBy("cluster").count().collect()}
    blocks = F.array(*[F.lit(-(-sizes.get(c, 0) // BLOCK_REQUESTS)) for c in range(count)])
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 + total // SAMPLED_ROWS)) == 0).select("vector").toPandas()
    top = np.quantile(clusters.bounds(_stack(sample["vector"])), 1 - TOP_SHARE, axis=0) if len(sample) else np.full(count, -np.inf)

    def walked(asked: DataFrame, lowest: np.ndarray, below: np.ndarray, share: float) -> DataFrame:
        """Rows found in the part of each cluster's list between two bounds."""

        @F.pandas_udf("array<struct<cluster: int, bound: double>>")
        def listed(vectors: pd.Series) -> pd.Series:
            bounds = clusters.bounds(_stack(vectors))
            on = (bounds >= lowest) & (bounds < below)
            return pd.Series([[{"cluster": c, "bound": b[c]} for c in np.flatnonzero(o)] for b, o in zip(bounds, on, strict=True)])

        row_blocks = 1 + int(total * share) // BLOCK_ROWS
        row_block = F.pmod(F.xxhash64("id"), F.lit(row_blocks)).alias("row_block")
        lists = (
            rows.select("id", "label", "vector", row_block, F.inline(listed("vector")))
            .withColumn("blocks", F.element_at(blocks, F.col("cluster") + 1)).where("blocks > 0")
            .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        )
        own_block = F.pmod(F.xxhash64("anchor_id", "slot"), F.element_at(blocks, F.col("cluster") + 1)).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)).cast("array<bigint>"))
        asked = asked.withColumn("block", own_block).withColumn("row_block", every)
        keys = ["cluster", "block", "row_block"]
        return asked.groupBy(*keys).cogroup(lists.groupBy(*keys)).applyInPandas(
            lambda left, right: _walk(left, right, k, same_label), "anchor_id bigint, slot int, id bigint, score bigint"
        )

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    best = lambda found: found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    none, everything = np.full(count, -np.inf), np.full(count, np.inf)
    first = stored(best(walked(requests.withColumn("need", F.col("low")), top, everything, TOP_SHARE)), "list-tops")
    reached = first.where(F.col("rank") == k).select("anchor_id", "slot", F.col("score").alias("reached"))
    need = F.greatest("low", F.coalesce("reached", F.lit(LOWEST)))
    asked = stored(requests.join(reached, ["anchor_id", "slot"], "left").withColumn("need", need).drop("reached"), "requests")
    # How far down its list each cluster must still look.
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    depth = F.when(length > 0, F.col("need") / length).otherwise(F.lit(float("-inf")))
    lowest = np.full(count, np.inf)
    for row in asked.groupBy("cluster").agg(F.min(depth).alias("depth")).collect():
        lowest[row["cluster"]] = row["depth"]
    return best(first.drop("rank").union(walked(asked, np.maximum(lowest, none), top, 1.0)))


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    low_percent: int = 50,
    high_percent: int = 95,
    clusters: int | None = None,
) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    ``vectors`` has columns id, label and vector (array of whole numbers);
    ``is_anchor`` is a condition on it. A row's score is its inner product
    with the anchor. The positives of an anchor are the ``positives`` rows of
    its label that score highest. For each, the first ``negatives`` rows of
    other labels are returned that score from ``low_percent`` to
    ``high_percent`` of it: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Ties go to the smaller id.

    Rows with a null id, label, vector or component take no part, nor do
    vectors whose length is not the most common one. Of rows with equal ids
    one takes part, the least by vector and label. Positives that score below
    zero have no negatives. Inner products must fit in 64 bits. ``clusters`` (2
    or more) follows from the number of anchors by default.
    """
    spark = vectors.sparkSession
    usable = (
        vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("anchor"))
        .where("id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(F.forall("vector", lambda x: x.isNotNull()))
        .groupBy("id").agg(F.min(F.struct(F.col("vector").cast("array<bigint>").alias("vector"), "label", "anchor")).alias("row"))
        .select("id", "row.*")
    )
    usable = stored(usable, "vectors")
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"))
    common = lengths.orderBy(F.desc("rows"), "size").first()
    if common is None or not common["anchors"]:
        return spark.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        )
    usable = usable.where(F.size("vector") == common["size"])
    rows = usable.drop("anchor")
    wanted = clusters or max(2, min(MAX_CLUSTERS, common["anchors"] // CLUSTER_ANCHORS))
    anchors, shared = cluster_anchors(usable.where("anchor").select(F.col("id").alias("anchor_id"), "label", "vector"), wanted)

    anyone = anchors.select("*", F.lit(0).alias("slot"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    chosen = first_matches(anyone, rows, shared, positives, True, common["rows"])
    chosen = stored(
        chosen.select("anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
        "positives",
    )
    # Whole-number limits: the least above and the greatest below the given shares.
    share = lambda percent: F.col("positive_score").cast("decimal(20, 0)") * percent / 100
    low, high = F.ceil(share(low_percent)), F.floor(share(high_percent))
    ranged = (
        anchors.join(chosen.where("positive_score >= 0"), "anchor_id")
        .select(*anchors.columns, "slot", low.cast("long").alias("low"), high.cast("long").alias("high"))
    )
    found = first_matches(ranged, rows, shared, negatives, False, common["rows"])
    return found.join(chosen, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def mine_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector among all vectors.

    Components are cut to 256ths. The labels of every seventh vector are moved
    on by one, so that close vectors of another label exist.
    """
    table = read_table(spark, tables_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("long"))
    vectors = table.where(finite).select(F.col("vec_id").alias("id"), label.alias("label"), scaled.alias("vector"))
    return mine_hard_negatives(vectors, F.col("id") % 50 == 0)
