"""Exact k-means on whole-number vectors, with distances bounded in a rotated space.

Vectors are rotated so that their first few coordinates carry most of the
variance. Two vectors are at least as far apart as these coordinates are, plus the
difference of the lengths of what is left. Centroids that this bound puts
further away than the best one can be left out; the others are compared in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.shared_tables import keep
from creditlens.sources.tables import load_table

CLUSTERS = 16
ROUNDS = 3
COMPONENTS = 64
# Integer steps per unit of a component.
STEPS = 64
# Rotated coordinates that are stored of each vector.
LEADING = 16
# Integers are kept within this bound, so squared distances fit 64 bits.
LARGEST = 1 << 27
# Share of the squared lengths by which rounding may raise a lower bound.
ROUNDING = 1e-9


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """vec_id and vector: floor(steps * x) of each component.

    Vectors that are null, have another number of components, or any that is null,
    infinite or not a number, are left out. Integers stay within +-2^27.
    """
    usable = (F.size("embedding") == components) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    whole = F.transform(
        "embedding",
        lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * steps))).cast("int"),
    )
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates of each vector, and the length of what they leave out."""
    leading = vectors @ axes
    rest = np.einsum("ij,ij->i", vectors, vectors, dtype=float) - np.einsum("ij,ij->i", leading, leading)
    return leading, np.sqrt(np.maximum(rest, 0))


def main_axes(vectors: DataFrame, components: int, leading: int) -> np.ndarray:
    """Directions of the greatest variance over all vectors, one per column."""
    if len(vectors.take(2)) < 2:
        return np.eye(components)[:, :leading]
    rows = vectors.select(array_to_vector(F.col("vector").cast("array<double>")).alias("vector"))
    return PCA(k=leading, inputCol="vector").fit(rows).pc.toArray()


def rotate(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Add each vector's leading coordinates and the length of the rest."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leading, rest = _rotated(_matrix(batch["vector"], len(axes)), axes)
            rows = pa.FixedSizeListArray.from_arrays(pa.array(leading.ravel()), axes.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, rows, pa.array(rest)], ["vec_id", "vector", "leading", "rest"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(add, f"vec_id {id_type}, vector array<int>, leading array<double>, rest double")


def nearest(
    vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally near ones the first."""
    own_leading, own_rest = _rotated(centroids, axes)
    lengths = (leading**2).sum(1) + rest**2, (own_leading**2).sum(1) + own_rest**2
    least = lengths[0][:, None] + lengths[1] - 2 * (leading @ own_leading.T + np.outer(rest, own_rest))
    least -= ROUNDING * (lengths[0][:, None] + lengths[1])

    def distance(rows: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return ((vectors[rows] - centroids[numbers]) ** 2).sum(1)

    every = np.arange(len(vectors))
    first = distance(every, least.argmin(1))
    rows, numbers = np.nonzero(least <= first[:, None])
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = distance(rows, numbers)
    found = distances.argmin(1)
    return found, distances[every, found]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch["vector"], len(axes)).astype(np.int64)
    leading = _matrix(batch["leading"], axes.shape[1])
    return vectors, *nearest(vectors, leading, batch["rest"].to_numpy(), centroids, axes)


def move_centroids(rotated: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of its vectors; those without any stay.

    A task sends one row of sums per centroid and component, however many vectors it has.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors, found, _ = _assigned(batch, centroids, axes)
            np.add.at(sums, found, vectors)
            counts += np.bincount(found, minlength=len(counts))
        cluster, component = np.indices(sums.shape)
        columns = [cluster.ravel(), component.ravel(), sums.ravel(), np.repeat(counts, sums.shape[1])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["cluster", "component", "total", "members"])

    parts = rotated.mapInArrow(total, "cluster long, component long, total long, members long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("members")).collect():
        cluster, component, summed, members = row
        if members:
            moved[cluster, component] = summed // members
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
    steps: int = STEPS, leading: int = LEADING,
) -> DataFrame:
    """Group vectors around centroids: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    `vectors` has vec_id and embedding; `whole_vectors` says which count and how they
    become integers. The first centroids are the vectors whose ids have the
    least SHA-256 of `1:<vec_id>`. In each round every vector goes to the nearest
    centroid (squared Euclidean distance, the first of equally near ones), which then
    moves to the floor of its vectors' mean. Vectors are assigned once more after the
    last round. Inertia is the distance summed over a cluster and over all vectors;
    centroid_sha256 is that of the final centroid's components, joined by commas.

    Repeated rows count each, and may all be first centroids. With fewer vectors than
    clusters, each begins as one. Other columns are not read; an empty table gives no
    rows. Only centroids and axes, whose size is fixed, pass through the driver.
    """
    spark = vectors.sparkSession
    whole = keep(whole_vectors(vectors, components, steps), "whole-vectors")
    axes = main_axes(whole, components, leading)
    rotated = keep(rotate(whole, axes), "rotated-vectors")
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row[0] for row in first], np.int64).reshape(-1, components)
    for _ in range(rounds if first else 0):
        centroids = move_centroids(rotated, centroids, axes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found, distances = _assigned(batch, centroids, axes)
            columns = [batch["vec_id"], pa.array(found, pa.int32()), pa.array(distances)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    assigned = keep(rotated.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [
        (number, inertia[number], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist()) if number in inertia
    ]
    found = spark.createDataFrame(about, "of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(found), F.col("cluster") == F.col("of")).drop("of")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster_vectors(load_table(spark, data_dir, "embeddings"))
