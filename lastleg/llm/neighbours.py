"""Nearest neighbour search by cosine similarity, with one vantage-point tree (Yianilos, 1993) per shard.

Chord distance between unit vectors is a metric that decreases as cosine similarity increases. Each node splits its
vectors at the median distance from a vantage point, and the triangle inequality gives a lower bound on a query's
distance to either subtree.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from lastleg.llm.batches import (
    Batches,
    as_one_list,
    map_batches,
    find_run_starts,
    runs,
    slices,
    align_batches_to_groups,
)
from lastleg.llm.rows import stored
from lastleg.session import get_shuffle_partitions

# Rounding error must not affect pruning. Chord distance takes a square root, so it is less precise near zero.
_COSINE_TOLERANCE = 1e-12
_CHORD_TOLERANCE = 1e-6

_TREES_PER_FOREST = 8
_QUERY_COMPONENTS = 2**19
_TREE_SCHEMA = "shard long, dimension int, ids array<long>, vectors array<double>, radii array<double>, copies array<long>"


@dataclass(frozen=True)
class VantageIndex:
    """An index with one tree per row. A node is an array range: vantage point, near subtree, then far subtree."""

    trees: DataFrame
    shards: int
    leaf_rows: int

    def search(
        self,
        queries: DataFrame,
        neighbours: int,
        relaxation: float = 1.0,
        block_bytes: int = 2**26,
    ) -> DataFrame:
        """Return each query's nearest neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and cosine ``score``.

        A subtree is pruned if ``relaxation`` times its minimum chord distance exceeds the distance to the current k-th
        neighbour. At 1 the search is exact; above 1, each neighbour's distance is within that factor of the true one.

        The work is split into tiles, each pairing a forest of a few trees with about ``block_bytes`` of queries. This
        bounds tile size regardless of either input, and shuffles a query once per forest rather than once per tree.

        Ties are broken by the smaller id. Rows with the query's own id are excluded; if too few candidates remain,
        all are returned. Queries are validated like indexed rows, then deduplicated.
        """
        if neighbours < 1 or relaxation < 1:
            raise ValueError(
                "the number of neighbours and the relaxation must be at least 1"
            )
        valid_queries = stored(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query_hash", xxhash64("vec_id", "vectors"))
        )
        candidates = map_batches(
            self._tiles(valid_queries, block_bytes),
            partial(
                _search_trees,
                leaf_rows=self.leaf_rows,
                neighbours=neighbours,
                relaxation=relaxation,
            ),
            "query_id long, query_hash long, vec_id long, score double",
        )
        rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
            desc("score"), "vec_id"
        )
        ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= neighbours
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _tiles(self, queries: DataFrame, block_bytes: int) -> DataFrame:
        """Partition by ``tile``, with trees first (held in memory) and then queries (streamed in a fixed order)."""
        num_partitions = get_shuffle_partitions(queries.sparkSession)
        num_blocks = _count_partitions(queries, block_bytes)
        # Group trees into a forest only when that leaves no task idle.
        num_forests = min(
            self.shards,
            math.ceil(
                max(self.shards / _TREES_PER_FOREST, num_partitions / num_blocks)
            ),
        )
        tree_rows = self.trees.withColumns(
            {"forest": col("shard") % num_forests, "block": _explode_range(num_blocks)}
        )
        query_rows = queries.withColumns(
            {
                "forest": _explode_range(num_forests),
                "block": pmod("query_hash", num_blocks),
            }
        )
        combined = tree_rows.unionByName(query_rows, allowMissingColumns=True)
        tiled = combined.withColumn(
            "tile", col("forest") * num_blocks + col("block")
        ).drop("shard", "forest", "block")
        partitioned = tiled.repartition(
            min(num_forests * num_blocks, max(num_forests, num_blocks, num_partitions)),
            "tile",
        )
        return partitioned.sortWithinPartitions(
            "tile", col("ids").isNull(), "dimension", "query_hash"
        )


def build_index(
    df: DataFrame, shard_bytes: int = 2**22, leaf_rows: int = 128
) -> VantageIndex:
    """Index each row's ``embedding`` by ``vec_id``, in shards of about ``shard_bytes``.

    Rows are dropped if their id is null, or their vector is null, empty, zero or has a null or non-finite component.
    Only vectors of the same dimension are compared. Duplicate rows count as separate candidates. Empty input yields
    an index that returns no results. Other columns are ignored, regardless of name.
    """
    # Collapse duplicate rows into a count to avoid shard skew; equal vectors are distributed by their ids.
    deduplicated = stored(
        _filter_valid_vectors(df).groupBy("vec_id", "dimension", "vectors").count()
    )
    num_shards = _count_partitions(deduplicated, shard_bytes)
    sharded = deduplicated.withColumn("draw", xxhash64("vec_id", "vectors")).withColumn(
        "shard", pmod("draw", num_shards)
    )
    sorted_df = sharded.repartition(num_shards, "shard").sortWithinPartitions(
        "shard", "dimension", "draw"
    )
    trees = map_batches(
        sorted_df, partial(_build_trees, leaf_rows=leaf_rows), _TREE_SCHEMA
    )
    return VantageIndex(stored(trees), num_shards, leaf_rows)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vectors"),
    )
    is_finite = forall("vectors", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vectors", lambda value: value != 0)
    )
    return valid_df.withColumn("dimension", size("vectors"))


def _count_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions of ``partition_bytes`` needed to hold the vectors (at least one)."""
    num_components = df.agg(F.sum("dimension")).first()[0] or 1
    return math.ceil(num_components * np.float64().nbytes / partition_bytes)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


class _Vectors:
    """Row vectors, each scaled by a power of two to avoid overflow and underflow when squared. Cosines are unchanged."""

    def __init__(self, components: pa.Array, dimension: int):
        matrix = components.to_numpy().reshape(-1, dimension)
        self.scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt(np.square(self.scaled).sum(axis=1))
        self.units = self.scaled / self.norms[:, None]

    def cosines(
        self, rows: np.ndarray, other: "_Vectors", other_rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosines pair by pair. Unlike a matrix product, this scores equal vectors equally at any position."""
        return (self.scaled[rows] * other.scaled[other_rows]).sum(axis=1) / (
            self.norms[rows] * other.norms[other_rows]
        )


def _cosine_to_chord_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _split_by_group_and_dimension(
    batch: pa.RecordBatch, group_col: str, *keys: np.ndarray
) -> Batches:
    return runs(
        batch, batch[group_col].to_numpy(), batch["dimension"].to_numpy(), *keys
    )


def _build_trees(batches: Batches, leaf_rows: int) -> Iterator[list]:
    for batch in align_batches_to_groups(batches, "shard"):
        for rows in _split_by_group_and_dimension(batch, "shard"):
            unit_vectors = _Vectors(
                rows["vectors"].flatten(), rows["dimension"][0].as_py()
            ).units
            order = np.arange(len(rows))
            radii = np.zeros(len(rows))
            stack = [(0, len(rows))]
            while stack:
                start, end = stack.pop()
                if end - start > leaf_rows:
                    # Rows arrive in hash order, so the first one is a random vantage point.
                    order[start:end].sort()
                    distances = _cosine_to_chord_distance(
                        unit_vectors[order[start + 1 : end]]
                        @ unit_vectors[order[start]]
                    )
                    by_distance = np.argsort(distances, kind="stable")
                    order[start + 1 : end] = order[start + 1 : end][by_distance]
                    near, far = _child_ranges(start, end)
                    radii[start] = distances[by_distance[far[0] - near[0]]]
                    stack += [near, far]
            rows = rows.take(order)
            arrays = (rows["vec_id"], rows["vectors"].flatten(), radii, rows["count"])
            yield [rows["shard"][:1], rows["dimension"][:1], *map(as_one_list, arrays)]


class _Tree:
    def __init__(self, row: pa.RecordBatch):
        self.ids, self.radii, self.copies = (
            row[name].flatten().to_numpy() for name in ("ids", "radii", "copies")
        )
        self.vectors = _Vectors(row["vectors"].flatten(), row["dimension"][0].as_py())


def _search_trees(
    batches: Batches, leaf_rows: int, neighbours: int, relaxation: float
) -> Iterator[list[np.ndarray]]:
    current_tile, forest = None, {}
    for batch in slices(batches, "vectors", _QUERY_COMPONENTS):
        for rows in _split_by_group_and_dimension(
            batch, "tile", batch["ids"].is_null().to_numpy(zero_copy_only=False)
        ):
            tile = rows["tile"][0].as_py()
            dimension = rows["dimension"][0].as_py()
            if tile != current_tile:
                current_tile, forest = tile, {}
            trees = forest.setdefault(dimension, [])
            if rows["ids"][0].is_valid:
                trees.extend(_Tree(rows.slice(i, 1)) for i in range(len(rows)))
                continue
            for tree in trees:
                search = _BatchSearch(tree, rows, leaf_rows, neighbours, relaxation)
                search.visit(np.arange(len(rows)), 0, len(tree.ids))
                query_indices, ranks = np.nonzero(search.scores > -np.inf)
                query_keys = (
                    rows[name].to_numpy()[query_indices]
                    for name in ("vec_id", "query_hash")
                )
                yield [
                    *query_keys,
                    search.found[query_indices, ranks],
                    search.scores[query_indices, ranks],
                ]


class _BatchSearch:
    """Traversal of one tree by a batch of queries, tracking the current top-k neighbours of each."""

    def __init__(
        self,
        tree: _Tree,
        queries: pa.RecordBatch,
        leaf_rows: int,
        neighbours: int,
        relaxation: float,
    ):
        self.tree = tree
        self.leaf_rows = leaf_rows
        self.neighbours = neighbours
        self.relaxation = relaxation
        self.ids = queries["vec_id"].to_numpy()
        self.vectors = _Vectors(
            queries["vectors"].flatten(), queries["dimension"][0].as_py()
        )
        self.scores = np.full((len(queries), neighbours), -np.inf)
        self.found = np.zeros((len(queries), neighbours), np.int64)

    def visit(self, query_indices: np.ndarray, start: int, end: int) -> None:
        if not len(query_indices) or start == end:
            return
        if end - start <= self.leaf_rows:
            self._offer(query_indices, start, end)
            return
        margin = (
            _cosine_to_chord_distance(
                self._offer(query_indices, start, start + 1)[:, 0]
            )
            - self.tree.radii[start]
        )
        near, far = _child_ranges(start, end)
        # Visit the subtree containing the most queries first, so its results can prune the other.
        for child, min_distance in sorted(
            [(near, margin), (far, -margin)], key=lambda branch: np.sum(branch[1] > 0)
        ):
            search_radius = _cosine_to_chord_distance(self.scores[query_indices, -1])
            self.visit(
                query_indices[
                    (min_distance - _CHORD_TOLERANCE) * self.relaxation <= search_radius
                ],
                *child
            )

    def _offer(self, query_indices: np.ndarray, start: int, end: int) -> np.ndarray:
        """Merge a range of rows into each query's top-k and return their cosine similarities."""
        tree, k = self.tree, self.neighbours
        cosines = self.vectors.units[query_indices] @ tree.vectors.units[start:end].T
        masked_cosines = np.where(
            self.ids[query_indices, None] == tree.ids[start:end], -np.inf, cosines
        )
        threshold = self.scores[query_indices, -1]
        if end - start > k:
            threshold = np.maximum(
                threshold, np.partition(masked_cosines, -k, axis=1)[:, -k]
            )
        hit_queries, hit_rows = np.nonzero(
            masked_cosines > threshold[:, None] - _COSINE_TOLERANCE
        )
        copies = np.minimum(tree.copies[hit_rows + start], k)
        hit_queries = np.repeat(query_indices[hit_queries], copies)
        hit_rows = np.repeat(hit_rows + start, copies)

        updated = np.unique(hit_queries)
        merged_queries = np.concatenate([np.repeat(updated, k), hit_queries])
        scores = np.concatenate(
            [
                self.scores[updated].ravel(),
                self.vectors.cosines(hit_queries, tree.vectors, hit_rows),
            ]
        )
        ids = np.concatenate([self.found[updated].ravel(), tree.ids[hit_rows]])
        order = np.lexsort([ids, -scores, merged_queries])
        top_k = order[find_run_starts(merged_queries[order])[:, None] + np.arange(k)]
        self.scores[updated], self.found[updated] = scores[top_k], ids[top_k]
        return cosines
