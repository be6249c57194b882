"""Groups near-duplicate embeddings, using E8 lattice LSH to find candidate pairs and cosine similarity to verify them.

Identical vectors are first deduplicated and counted. Each vector's quantized code is then shuffled to its cells,
where the vectors probing a cell (queries) are multiplied, tile by tile, with those whose home cell it is (targets).
Full vectors are joined in only where the codes cannot rule out a link. Pairs are materialized only inside tasks,
which emit one row per linked vector.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from wattshed.llm import direction_codes
from wattshed.llm.arrays import (
    columns_to_numpy,
    run_offsets,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from wattshed.llm.components import connected_components, with_component
from wattshed.llm.inputs import prepare_vectors
from wattshed.llm.lattice import LatticeHash, probes_hit_home_cell
from wattshed.llm.skew import look_up
from wattshed.llm.staging import stage, stage_with_metrics
from wattshed.llm.tiles import tile_bucket_key, assign_tiles
from wattshed.operators.joins import union_by_name

TILE_ROWS = 1024
BUCKET_ROWS = 4096
QUANTIZED_BUCKET_ROWS = 16_384

# Number of hash tables processed per pass, which bounds the shuffle data on disk.
TABLES_AT_ONCE = 16

# A pair of hashes is the join key that maps a vector's results back to its exact duplicates.
_CONTENT_HASH = "struct(xxhash64(embedding) AS low, xxhash64(1, embedding) AS high)"
_ASSIGNMENTS_SCHEMA = "vec_id long, cell long, table int, tile long, seeks_here boolean, hosts_here boolean"
_LINKS_SCHEMA = "vec_id long, n_links long, partner long"


def similar_vector_groups(
    rows: DataFrame, threshold: float = 0.9, miss_rate: float = 1e-4
) -> DataFrame:
    """Return one row per `vec_id` with `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    Two vectors are linked if they collide in a lattice cell and their double-precision cosine similarity is at
    least `threshold`. Regardless of input size, a pair exactly at the threshold is missed with a probability of
    about `miss_rate`, and more similar pairs are missed far less often.

    Null, empty, zero and non-finite vectors have no links, and shorter vectors are zero-padded. Rows with a null
    id are dropped, rows that share an id count once, and other columns are ignored.
    """
    vectors = stage(
        prepare_vectors(rows).selectExpr("*", f"{_CONTENT_HASH} AS content")
    )
    agg_exprs = expr("min(vec_id) AS vec_id"), expr("count(*) AS copies")
    deduplicated, metrics = stage_with_metrics(
        vectors.groupBy("content", "embedding").agg(*agg_exprs),
        vectors="count(embedding)",
        dimensions="max(array_size(embedding))",
    )
    distinct_vectors = deduplicated.dropna().drop("content")
    dimensions = metrics["dimensions"]
    lattice = LatticeHash.design(metrics["vectors"], threshold, miss_rate)

    links_per_pass = []
    for first_table in range(0, lattice.tables, TABLES_AT_ONCE):
        tables = range(lattice.tables)[first_table : first_table + TABLES_AT_ONCE]
        assignments = _assign_vectors_to_tiles(
            distinct_vectors, metrics["vectors"], dimensions, lattice, tables
        )
        candidates = assignments.groupBy("pack").applyInArrow(
            lambda bucket: _filter_candidates(bucket, threshold), _ASSIGNMENTS_SCHEMA
        )
        links_per_pass.append(
            _verify_candidates(
                candidates, distinct_vectors, dimensions, lattice, threshold
            )
        )
    links = union_by_name(links_per_pass)

    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = (
        with_component(
            deduplicated,
            connected_components(links.select("vec_id", "partner")),
            "vec_id",
        )
        .join(link_counts, "vec_id", "left")
        .filter("copies > 1 OR n_links > 0")
        .selectExpr(
            "content",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "component_id",
            "copies AS load",
        )
    )
    vector_keys = vectors.selectExpr(
        "vec_id", "content", "embedding IS NOT NULL AS usable"
    )
    return (
        look_up(vector_keys, groups, "content", xxhash64("vec_id"))
        .selectExpr(
            "vec_id",
            "if(usable AND n_links > 0, n_links, 0) AS n_links",
            "if(usable AND n_links > 0, component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id = component_id"))
    )


def _assign_vectors_to_tiles(
    distinct_vectors: DataFrame,
    n_vectors: int,
    dimensions: int,
    lattice: LatticeHash,
    tables: range,
) -> DataFrame:
    """Return one row per vector and assigned tile, with the vector's quantized code, for a range of hash tables."""

    def encode_and_hash(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, TILE_ROWS)
            for batch in batches
            for start in range(0, len(batch), TILE_ROWS)
        ):
            unit_vectors = normalize_rows(to_matrix(chunk["embedding"], dimensions))
            codes, error_bounds = direction_codes.encode(unit_vectors)
            cells = to_list_array(
                lattice.cells(unit_vectors, tables).reshape(len(chunk), -1)
            )
            yield pa.record_batch(
                {
                    "vec_id": chunk["vec_id"],
                    "code": codes,
                    "slack": error_bounds,
                    "cells": cells,
                }
            )

    cells_per_table = lattice.probes + 1
    encoded = stage(
        distinct_vectors.mapInArrow(
            encode_and_hash, "vec_id long, code binary, slack float, cells array<long>"
        )
    )
    members = encoded.selectExpr(
        "vec_id", "code", "slack", "posexplode(cells) AS (visit, cell)"
    ).selectExpr(
        "* EXCEPT (visit)",
        f"int({tables[0]} + visit div {cells_per_table}) AS table",
        "true AS seeks",
        f"visit % {cells_per_table} = 0 AS hosts",
    )
    assignments = assign_tiles(members, ["cell"], "vec_id", TILE_ROWS).drop(
        "seeks", "hosts"
    )
    return assignments.withColumn(
        "pack",
        tile_bucket_key(
            "cell", n_vectors * len(tables) * cells_per_table // QUANTIZED_BUCKET_ROWS
        ),
    )


def _verify_candidates(
    candidates: DataFrame,
    distinct_vectors: DataFrame,
    dimensions: int,
    lattice: LatticeHash,
    threshold: float,
) -> DataFrame:
    """Join the candidates to their full vectors and compute the links between them."""
    candidates, metrics = stage_with_metrics(candidates, seats="count(*)")
    with_vectors = candidates.join(distinct_vectors, "vec_id").withColumn(
        "pack", tile_bucket_key("cell", metrics["seats"] // BUCKET_ROWS)
    )
    return stage(
        with_vectors.groupBy("pack").applyInArrow(
            lambda bucket: _compute_links(bucket, lattice, dimensions, threshold),
            _LINKS_SCHEMA,
        )
    )


def _iter_tile_indices(bucket: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query row indices and target row indices of each tile."""
    cells, tiles, is_query, is_target = columns_to_numpy(
        bucket, "cell", "tile", "seeks_here", "hosts_here"
    )
    order = np.lexsort([tiles, cells])
    for members in np.split(order, run_offsets(cells[order], tiles[order])[1:-1]):
        yield members[is_query[members]], members[is_target[members]]


def _filter_candidates(bucket: pa.Table, threshold: float) -> pa.Table:
    """Keep the assignments whose quantized codes cannot rule out a link within their tile."""
    decoded = direction_codes.decode(bucket["code"])
    error_bounds = bucket["slack"].to_numpy()
    lower_bounds = direction_codes.cosine_lower_bounds(
        error_bounds + error_bounds.max(), threshold, decoded.shape[1]
    )
    is_candidate = np.zeros(len(bucket), bool)
    for left, right in _iter_tile_indices(bucket):
        query_hits, target_hits = (
            decoded[left] @ decoded[right].T >= lower_bounds[left, None]
        ).nonzero()
        left, right = left[query_hits], right[target_hits]
        is_candidate[left[left != right]] = is_candidate[right[left != right]] = True
    return bucket.drop_columns(["code", "slack", "pack"]).filter(is_candidate)


def _compute_links(
    bucket: pa.Table, lattice: LatticeHash, dimensions: int, threshold: float
) -> pa.Table:
    """Return the link count and smallest reachable id for each vector and tile in which it has links."""
    ids, copies, tables = columns_to_numpy(bucket, "vec_id", "copies", "table")
    unit_vectors = normalize_rows(to_matrix(bucket["embedding"], dimensions))
    pairs = []
    for left, right in _iter_tile_indices(bucket):
        query_hits, target_hits = (
            (unit_vectors[left] @ unit_vectors[right].T >= threshold)
            & (left[:, None] != right)
        ).nonzero()
        pairs.append((left[query_hits], right[target_hits]))
    left, right = map(np.concatenate, zip(*pairs))
    if len(left):
        left, right = _deduplicate_pairs(
            left, right, ids, tables, unit_vectors, lattice
        )

    n_links = np.zeros(len(ids), np.int64)
    min_ids = ids.copy()
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    while (min_ids[left] != min_ids[right]).any():
        np.minimum.at(min_ids, left, min_ids[right])
        np.minimum.at(min_ids, right, min_ids[left])
    return pa.table({"vec_id": ids, "n_links": n_links, "partner": min_ids}).filter(
        n_links > 0
    )


def _deduplicate_pairs(
    left: np.ndarray,
    right: np.ndarray,
    ids: np.ndarray,
    tables: np.ndarray,
    unit_vectors: np.ndarray,
    lattice: LatticeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the (query, target) row pairs that should be counted in their current cell.

    A pair can collide in many cells but is counted once, in the first hash table where it collides. If each vector
    probes the other's home cell in that table, the smaller id is the query. Rehashing the few linked rows avoids
    shuffling the full cell list with every copy of a vector.
    """
    is_linked = np.zeros(len(ids), bool)
    is_linked[left] = is_linked[right] = True
    cells = np.zeros((len(ids), lattice.tables, lattice.probes + 1), np.int64)
    cells[is_linked] = lattice.cells(unit_vectors[is_linked])
    for table in range(lattice.tables):
        query_cells = cells[left, table]
        target_cells = cells[right, table]
        pair_table = tables[left]
        has_reverse_hit = probes_hit_home_cell(target_cells, query_cells)
        is_duplicate = (table < pair_table) & (
            has_reverse_hit | probes_hit_home_cell(query_cells, target_cells)
        )
        is_duplicate |= (
            (table == pair_table) & has_reverse_hit & (ids[left] > ids[right])
        )
        left = left[~is_duplicate]
        right = right[~is_duplicate]
    return left, right
