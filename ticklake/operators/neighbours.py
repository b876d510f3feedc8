"""Approximate nearest neighbour search over unit vectors, at a fixed cost per point.

Hierarchical k-means partitions the points into cells, splitting oversized cells until none remain.
Each point belongs to one home cell, and at each level keeps the few cells with the nearest
centroids as its probe cells. It is compared only with the members of those cells.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklake.workspace import materialize

_PROBE_SCHEMA = (
    "id bigint, vector array<double>, cell bigint, closeness double, home boolean"
)
_MATCH_SCHEMA = "id bigint, match_id bigint, similarity double"

_MAX_CHILDREN = 256
_SAMPLE_PER_CHILD = 40
_K_MEANS_ITERATIONS = 8
_POINTS_PER_GROUP = 2000

# Sized so that the dot products between a batch and a cell's members fit in the CPU cache.
_BATCH_ROWS = 256


def find_nearest_neighbours(
    points: DataFrame, k: int, probes: int = 12, cell_size: int = 250
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``id`` by dot product of the unit ``vector``.

    Results are the top matches in the point's ``probes`` cells, and nearly always the true nearest
    neighbours. Each has its exact ``similarity`` and its rank in ``place``. ``points`` is read
    twice, so it should be materialized.
    """
    assignments = assign_probe_cells(points, max(probes, k + 1), cell_size)
    members = (
        assignments.filter("home")
        .select("id", "vector", "cell")
        .toDF("id", "vector", "cell")
    )
    cells = assignments.groupBy("cell").cogroup(members.groupBy("cell"))
    matches = cells.applyInArrow(
        lambda queries, candidates: _search_cell(queries, candidates, k), _MATCH_SCHEMA
    )
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "match_id")
    return matches.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= k
    )


def assign_probe_cells(points: DataFrame, probes: int, cell_size: int) -> DataFrame:
    """Assign up to ``probes`` cells per point, each ``home`` to at most 3 * ``cell_size`` points."""
    root_assignment = {
        "cell": F.lit(0).cast("bigint"),
        "closeness": F.lit(1.0),
        "home": F.lit(True),
    }
    assignments = points.select("id", "vector").withColumns(root_assignment)
    while True:
        cell_sizes = assignments.filter("home").groupBy("cell").count()
        oversized_cells = materialize(
            cell_sizes.filter(F.col("count") > 3 * cell_size), "crowded-cells"
        )
        if oversized_cells.isEmpty():
            return assignments
        refined = assignments.join(oversized_cells, "cell", "anti").unionByName(
            _split_oversized_cells(assignments, oversized_cells, probes, cell_size)
        )
        rank_window = Window.partitionBy("id").orderBy(
            F.desc("home"), F.desc("closeness"), "cell"
        )
        top_probes = refined.withColumn(
            "rank", F.row_number().over(rank_window)
        ).filter(F.col("rank") <= probes)
        assignments = materialize(top_probes.drop("rank"), "visits")


def _split_oversized_cells(
    assignments: DataFrame, oversized_cells: DataFrame, probes: int, cell_size: int
) -> DataFrame:
    """Train centroids on a sample of each oversized cell and reassign its points to the nearest."""
    member_count = F.col("count")
    num_children = F.least(F.ceil(member_count / cell_size), F.lit(_MAX_CHILDREN))
    oversized_assignments = assignments.join(
        oversized_cells.withColumn("children", num_children), "cell"
    )
    hash_bucket = F.pmod(F.xxhash64("id", "cell"), member_count)
    sample = oversized_assignments.filter(
        F.col("home") & (hash_bucket < num_children * _SAMPLE_PER_CHILD)
    )
    centroid_schema = "cell bigint, count bigint, centres array<double>"
    centroids = sample.groupBy("cell").applyInArrow(_train_centroids, centroid_schema)

    # Salt each cell to keep groups small, and replicate its centroids to every salted group.
    num_groups = F.ceil(member_count / _POINTS_PER_GROUP)
    replicated_centroids = centroids.withColumn(
        "group", F.explode(F.sequence(F.lit(0), num_groups - 1))
    )
    salted_groups = oversized_assignments.withColumn(
        "group", hash_bucket % num_groups
    ).groupBy("cell", "group")
    return salted_groups.cogroup(
        replicated_centroids.groupBy("cell", "group")
    ).applyInArrow(
        lambda group, centroid_table: _assign_to_child_cells(
            group, centroid_table, probes
        ),
        _PROBE_SCHEMA,
    )


def _train_centroids(sample: pa.Table) -> pa.Table:
    """Train centroids with spherical k-means, dropping those with no assigned points."""
    sample = sample.sort_by("id")
    vectors = _to_matrix(sample["vector"])
    centroids = np.random.default_rng(0).permutation(vectors)[
        : sample["children"][0].as_py()
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        sums = centroids * 1e-3
        np.add.at(
            sums,
            _compute_jittered_similarity(sample, centroids).argmax(axis=1),
            vectors,
        )
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    used_centroids = centroids[
        np.unique(_compute_jittered_similarity(sample, centroids).argmax(axis=1))
    ]
    return sample.select(["cell", "count"])[:1].append_column(
        "centres", pa.array([used_centroids.ravel()])
    )


def _assign_to_child_cells(
    assignments: pa.Table, centroid_table: pa.Table, probes: int
) -> pa.Table:
    if not assignments.num_rows:
        return pa.table({})
    centroids = _to_matrix(centroid_table["centres"]).reshape(
        -1, len(assignments["vector"][0])
    )
    similarities = _compute_jittered_similarity(assignments, centroids)
    nearest = np.argsort(-similarities, axis=1)[:, :probes]
    rows, ranks = np.indices(nearest.shape).reshape(2, -1)
    child_cells = (
        assignments["cell"].to_numpy()[rows] * (_MAX_CHILDREN + 1) + nearest.ravel() + 1
    )
    columns = {
        "id": assignments["id"].take(rows),
        "vector": assignments["vector"].take(rows),
        "cell": child_cells,
        "closeness": similarities[rows, nearest.ravel()],
        "home": assignments["home"].to_numpy()[rows] & (ranks == 0),
    }
    return pa.table(columns)


def _compute_jittered_similarity(points: pa.Table, centroids: np.ndarray) -> np.ndarray:
    """Compute dot products with id-based jitter to spread duplicate points over tied centroids."""
    jitter = np.sin(
        np.outer(points["id"].to_numpy() % 1_000_003, 1.0 + np.arange(len(centroids)))
    )
    return _to_matrix(points["vector"]) @ centroids.T + 1e-9 * jitter


def _search_cell(queries: pa.Table, members: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` matches among a cell's members, excluding self-matches."""
    if not members.num_rows:
        return pa.table({})
    query_vectors = _to_matrix(queries["vector"])
    member_vectors = _to_matrix(members["vector"])
    query_ids = queries["id"].to_numpy()
    member_ids = members["id"].to_numpy()
    match_ids = np.empty((len(query_ids), k), np.int64)
    similarities = np.empty((len(query_ids), k))
    for start in range(0, len(query_ids), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        scores = np.where(
            query_ids[batch, None] == member_ids,
            -np.inf,
            query_vectors[batch] @ member_vectors.T,
        )
        rows = np.arange(len(scores))
        for rank in range(k):
            best = scores.argmax(axis=1)
            match_ids[batch, rank], similarities[batch, rank] = (
                member_ids[best],
                scores[rows, best],
            )
            scores[rows, best] = -np.inf
    valid_indices = np.nonzero(np.isfinite(similarities))
    columns = {
        "id": query_ids[valid_indices[0]],
        "match_id": match_ids[valid_indices],
        "similarity": similarities[valid_indices],
    }
    return pa.table(columns)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
