"""Approximate nearest neighbours by inner product, using windows on shifted Hilbert curves (Liao et al., 2001).

Each curve orders a different random projection of the vectors. Spark range-partitions the indexed rows and queries
by their curve keys to give them a position on every curve. A query's candidates are the rows within a radius of its
positions, and they are reranked using the original vectors.

The radius is calibrated on two bounded query samples, whose ground truth is computed by brute force: it is the
smallest radius that reaches the target recall on both. One sample is uniform over all queries. The other is stratified,
with one query per occupied curve cell, so that a large cluster of exact or near duplicates cannot dominate the
estimate. The radius is small for vectors with structure. For vectors spread evenly over many dimensions it approaches
the length of the curve, and the search then costs as much as a blocked full scan.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, lit, xxhash64

from wattshed.llm.arrays import columns_to_numpy, to_matrix, normalize_rows
from wattshed.llm.hilbert import BITS, hilbert_keys
from wattshed.llm.inputs import prepare_vectors
from wattshed.llm.staging import stage, stage_with_metrics
from wattshed.llm.tiles import assign_tiles
from wattshed.operators.joins import top_n_per_key
from wattshed.session import small_frame

log = logging.getLogger(__name__)

# Number of consecutive curve rows searched as one block, and the maximum number of queries per block in one task.
BLOCK_ROWS = 2048

# Each pass widens the radius by this factor and prunes candidates that score below the previous pass's k-th best.
_RADIUS_GROWTH_FACTOR = 8
_QUERY_BATCH_SIZE = 256
_SCORES_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class CurveSearch:
    """Settings to find `k` neighbours on `curves` curves of `axes` dimensions, measuring `recall` on `sample_queries`."""

    k: int = 20
    curves: int = 8
    axes: int = 16
    recall: float = 0.96
    sample_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame, queries: DataFrame, search: CurveSearch = CurveSearch()
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product as `query_id`, `rank` (from 1), `vec_id`, `score`.

    Both inputs must have `vec_id` and `embedding`; a query never matches the row with its own id. Scores are
    summed in double precision in component order, and ties are broken by the smaller id. A query with fewer than
    `k` candidates returns all of them. Null, empty, zero and non-finite vectors are excluded, as are rows
    without an id. Shorter vectors are zero-padded, rows are deduplicated by id, and other columns are
    ignored.
    """
    # Among identical vectors, only the first k + 1 can ever appear in a query's top k.
    index_df = top_n_per_key(
        prepare_vectors(rows).dropna(), ["embedding"], ["vec_id"], keep=search.k + 1
    )
    queries_df = prepare_vectors(queries).dropna()
    points, metrics = stage_with_metrics(
        index_df.withColumn("is_query", lit(False)).unionByName(
            queries_df.withColumn("is_query", lit(True))
        ),
        rows="count_if(NOT is_query)",
        queries="count_if(is_query)",
        dimensions="max(size(embedding))",
        longest="max(if(is_query, 0, aggregate(embedding, 0D, (length, x) -> hypot(length, x))))",
    )
    top_k_df = _rank_top_k(small_frame(rows.sparkSession, [], _SCORES_SCHEMA), search.k)
    if not (metrics["rows"] and metrics["queries"]):
        return top_k_df
    dimensions = metrics["dimensions"]
    positions_df = _position_on_curves(
        points, metrics["rows"], dimensions, metrics["longest"], search
    )
    radii = [_calibrate_radius(points, positions_df, dimensions, search)]
    while radii[0] > BLOCK_ROWS:
        radii.insert(0, radii[0] // _RADIUS_GROWTH_FACTOR)
    for radius in radii:
        min_scores = top_k_df.filter(f"rank = {search.k}").selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        top_k_df = stage(
            _rank_top_k(
                _search_windows(
                    positions_df,
                    min_scores,
                    radius,
                    metrics["rows"],
                    dimensions,
                    search.k,
                ),
                search.k,
            )
        )
    return top_k_df


def curve_keys(points: np.ndarray, search: CurveSearch) -> np.ndarray:
    """Return Hilbert key bytes for unit vectors, by vector and curve. Each curve has its own projection and grid shift."""
    rng = np.random.default_rng(search.seed)
    projected = points @ rng.normal(size=(points.shape[1], search.curves * search.axes))
    # Coordinates are roughly standard normal. Scale them to cover most of the grid, leaving room for the random shift.
    shifted = np.clip(projected / 7 + 0.5, 0, 1) * 0.8 + rng.uniform(
        0, 0.2, projected.shape[1]
    )
    return hilbert_keys((shifted * (1 << BITS)).reshape(-1, search.axes)).reshape(
        len(points), search.curves, -1
    )


def _position_on_curves(
    points: DataFrame, rows: int, dimensions: int, longest: float, search: CurveSearch
) -> DataFrame:
    """Return one row per point and `curve` with its coarse `cell` and `position` (the count of preceding indexed rows)."""

    @arrow_udf("array<binary>")
    def compute_keys(embeddings: pa.Array, is_query: pa.Array) -> pa.Array:
        # An extra coordinate maps all rows onto a unit sphere, reducing maximum inner product to nearest neighbour search.
        vectors = to_matrix(embeddings, dimensions)
        query_mask = is_query.to_numpy(zero_copy_only=False)
        vectors[query_mask], vectors[~query_mask] = (
            normalize_rows(vectors[query_mask]),
            vectors[~query_mask] / longest,
        )
        augmented = np.column_stack(
            [vectors, np.sqrt(np.maximum(0, 1 - np.square(vectors).sum(axis=1)))]
        )
        flat_keys = pa.array(
            map(bytes, curve_keys(augmented, search).reshape(-1, search.axes)),
            pa.binary(),
        )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * search.curves, flat_keys
        )

    sort_cols = ["curve", "key", "vec_id", "is_query"]
    cell_sql = f"substring(key, 1, {math.ceil(search.axes / 8)}) AS cell"
    sorted_df = (
        stage(points.withColumn("keys", compute_keys("embedding", "is_query")))
        .selectExpr(*points.columns, "posexplode(keys) AS (curve, key)")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(*points.columns, "curve", cell_sql, "spark_partition_id() AS part")
    )
    numbered_df = stage(
        sorted_df.mapInArrow(
            _add_preceding_row_counts, sorted_df.selectExpr("*", "0L AS before").schema
        )
    )
    partition_ids, row_counts = zip(
        *sorted(
            numbered_df.groupBy("part").agg(expr("count_if(NOT is_query)")).collect()
        )
    )
    offsets_df = small_frame(
        points.sparkSession,
        zip(partition_ids, accumulate(row_counts, initial=0)),
        "part int, start long",
    )
    return numbered_df.join(broadcast(offsets_df), "part").selectExpr(
        *points.columns,
        "curve",
        "cell",
        f"start + before - curve * {rows}L AS position",
    )


def _add_preceding_row_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add `before`, the number of indexed rows that precede each point in its partition."""
    running_count = 0
    for batch in batches:
        is_indexed = ~batch["is_query"].to_numpy(zero_copy_only=False)
        yield batch.append_column(
            "before", pa.array(running_count + np.cumsum(is_indexed) - is_indexed)
        )
        running_count += is_indexed.sum()


def _calibrate_radius(
    points: DataFrame, positions_df: DataFrame, dimensions: int, search: CurveSearch
) -> int:
    """Return the smallest radius greater than `k` that reaches the target recall on both query samples."""
    queries_df = positions_df.filter("is_query AND curve = 0").withColumn(
        "draw", xxhash64("vec_id", lit(search.seed))
    )
    columns = ["vec_id", "embedding", "0L AS position", "double('-Infinity') AS floor"]
    pools = queries_df, top_n_per_key(queries_df, ["cell"], ["draw"])
    samples = [
        pool.orderBy("draw").limit(search.sample_queries).selectExpr(*columns).toArrow()
        for pool in pools
    ]
    combined = pa.concat_tables(samples)
    unique_queries = combined.take(np.unique(combined["vec_id"], return_index=True)[1])

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                yield from _rerank(
                    unique_queries,
                    batch[start : start + BLOCK_ROWS],
                    0,
                    dimensions,
                    search.k,
                ).to_batches()

    index_df = points.filter("NOT is_query").selectExpr(
        "vec_id", "embedding", "0L AS position"
    )
    ground_truth = stage(
        _rank_top_k(index_df.mapInArrow(search_brute_force, _SCORES_SCHEMA), search.k)
    )
    query_positions = positions_df.filter("is_query").selectExpr(
        "vec_id AS query_id", "curve", "position AS origin"
    )
    true_pairs = query_positions.join(broadcast(ground_truth), "query_id")
    pair_positions = positions_df.filter("NOT is_query").join(
        broadcast(true_pairs), ["vec_id", "curve"]
    )
    min_gaps_df = pair_positions.groupBy("query_id", "vec_id").agg(
        expr("min(abs(position - origin)) AS gap")
    )
    query_ids, gaps = columns_to_numpy(min_gaps_df.toArrow(), "query_id", "gap")
    gaps_by_sample = (
        np.sort(gaps[np.isin(query_ids, sample["vec_id"])]) for sample in samples
    )
    radius = max(
        int(
            sample_gaps[: math.ceil(search.recall * len(sample_gaps))].max(
                initial=search.k + 1
            )
        )
        for sample_gaps in gaps_by_sample
    )
    log.info(
        "A radius of %d rows finds %d of %d true neighbours",
        radius,
        (gaps <= radius).sum(),
        len(gaps),
    )
    return radius


def _search_windows(
    positions_df: DataFrame,
    min_scores: DataFrame,
    radius: int,
    rows: int,
    dimensions: int,
    k: int,
) -> DataFrame:
    """Return each query's top `k` rows in every block its windows overlap, excluding scores below its `floor`."""
    first_block, last_block = (
        f"{bound} div {BLOCK_ROWS}" for bound in ("window_start", "window_end")
    )
    query_blocks = (
        positions_df.filter("is_query")
        .join(min_scores, "vec_id", "left")
        .selectExpr(
            "*",
            f"greatest(position - {radius}, 0) AS window_start",
            f"least(position + {radius}, {rows - 1}) AS window_end",
        )
        .selectExpr(
            *positions_df.columns,
            "floor",
            f"explode(sequence({first_block}, {last_block})) AS block",
        )
    )
    index_blocks = positions_df.filter("NOT is_query").selectExpr(
        "*", f"position div {BLOCK_ROWS} AS block"
    )
    members = (
        query_blocks.unionByName(index_blocks, allowMissingColumns=True)
        .withColumns({"seeks": col("is_query"), "hosts": ~col("is_query")})
        .fillna(-math.inf, ["floor"])
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _rerank(
            tile.filter(tile["seeks"]),
            tile.filter(tile["hosts"]),
            radius,
            dimensions,
            k,
        )

    tiles = assign_tiles(members, ["curve", "block"], "vec_id", BLOCK_ROWS).groupBy(
        "curve", "block", "tile"
    )
    return tiles.applyInArrow(search_tile, _SCORES_SCHEMA).distinct()


def _rerank(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    radius: int,
    dimensions: int,
    k: int,
) -> pa.Table:
    """Return each query's top `k` rows among those within `radius` positions that score at least its `floor`.

    Rounding in a matrix product varies between blocks, so it is only used to build a shortlist, with an error margin.
    The shortlist is then rescored in a fixed summation order, so a pair gets the same score in every block.
    """
    query_ids, query_positions, min_scores = columns_to_numpy(
        queries, "vec_id", "position", "floor"
    )
    row_ids, row_positions = columns_to_numpy(rows, "vec_id", "position")
    query_vectors = to_matrix(queries["embedding"], dimensions)
    row_vectors = to_matrix(rows["embedding"], dimensions)
    margins = (
        1e-15
        * dimensions
        * (np.abs(query_vectors) @ np.abs(row_vectors).max(axis=0, initial=0))
    )
    shortlist = [np.empty((0, 2), np.int64)]
    for start in range(0, len(queries) if len(rows) else 0, _QUERY_BATCH_SIZE):
        chunk = slice(start, start + _QUERY_BATCH_SIZE)
        in_window = (row_positions >= query_positions[chunk, None] - radius) & (
            row_positions <= query_positions[chunk, None] + radius
        )
        is_candidate = in_window & (row_ids != query_ids[chunk, None])
        approx_scores = np.where(
            is_candidate, query_vectors[chunk] @ row_vectors.T, -np.inf
        )
        kth = max(0, len(rows) - k)
        thresholds = (
            np.maximum(
                np.partition(approx_scores, kth, axis=1)[:, kth], min_scores[chunk]
            )
            - margins[chunk]
        )
        shortlist.append(
            np.argwhere(is_candidate & (approx_scores >= thresholds[:, None]))
            + (start, 0)
        )

    query_idx, row_idx = np.vstack(shortlist).T
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(query_vectors.T, row_vectors.T):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _rank_top_k(scores_df: DataFrame, k: int) -> DataFrame:
    rank_sql = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scores_df.selectExpr("query_id", rank_sql, "vec_id", "score").filter(
        f"rank <= {k}"
    )
