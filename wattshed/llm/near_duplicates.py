"""Finds near-duplicate texts using MinHash LSH candidates, an odd-sketch filter and exact Jaccard verification.

Identical shingle sets are first deduplicated to one representative. Members of an oversized LSH bucket are then
compared only with its hub (the most central member), which merges a large cluster of near duplicates in linear time.
Finally, in every bucket, documents outside the largest component are compared with all members, so every edge that
could merge two components is checked. Candidate pairs are only materialised inside tasks, which emit spanning forests.
"""

import logging
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from wattshed.llm.arrays import (
    chunk_by_size,
    columns_to_numpy,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_text_size,
    to_list_array,
    to_matrix,
)
from wattshed.llm.components import connected_components, with_component
from wattshed.llm.inputs import prepare_texts, quoted
from wattshed.llm.odd_sketch import Sketcher
from wattshed.llm.skew import is_hot_key, look_up
from wattshed.llm.staging import stage, stage_with_metrics
from wattshed.llm.tiles import tile_bucket_key, assign_tiles
from wattshed.operators.joins import top_n_per_key
from wattshed.session import small_frame

log = logging.getLogger(__name__)

# Members of buckets larger than this are compared with the bucket's hub first.
CROWDED_BUCKET = 200

# Each side of a tile holds about a million shingles, and at most about a thousand documents.
TILE_LOAD = 1_000_000
_MEMBER_COST_SQL = "n_shingles + 1000"

_PAIR_BATCH_SIZE = 50_000

_FINGERPRINTS_SCHEMA = "doc_id long, n_shingles long, set_hash binary, bands array<long>, sketch array<long>"
_SHINGLE_SETS_SCHEMA = "doc_id long, set_hash binary, shingles binary"
_MEMBER_COLUMNS = ("doc_id", "n_shingles", "component_id", "band", "bucket")
_LINKS_SCHEMA = "node long, component_id long"


def near_duplicate_groups(
    docs: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Return one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Two documents are linked if the Jaccard similarity of their word shingles, after ASCII lowercasing,
    meets the threshold of `sketcher`. Every link is verified on the full sets of 64-bit shingle hashes.

    Null or blank texts have no shingles and no links. Long texts are not truncated. Rows without an id are
    dropped, and rows with the same id are deduplicated to the largest shingle set. Other columns are ignored.
    """
    log.info(
        "%d bands; pairs estimated at %.3f or more are verified",
        sketcher.band_count,
        sketcher.min_estimate,
    )
    texts = prepare_texts(docs)
    fingerprints = texts.mapInArrow(
        lambda batches: _compute_fingerprints(batches, sketcher), _FINGERPRINTS_SCHEMA
    )
    fingerprints = stage(
        top_n_per_key(fingerprints, ["doc_id"], ["n_shingles DESC", "set_hash"])
    )
    distinct_df = stage(
        top_n_per_key(fingerprints.filter("n_shingles > 0"), ["set_hash"], ["doc_id"])
    )
    bucketed_df, metrics = stage_with_metrics(
        _find_shared_buckets(distinct_df), largest="max(array_max(buckets.size))"
    )

    components = small_frame(docs.sparkSession, [], _LINKS_SCHEMA)
    if (metrics["largest"] or 0) > CROWDED_BUCKET:
        components = connected_components(
            _find_verified_links(
                _select_hub_probes(bucketed_df), distinct_df, texts, sketcher
            )
        )
    new_links = _find_verified_links(
        _select_cross_component_probes(bucketed_df, components),
        distinct_df,
        texts,
        sketcher,
    )
    components = connected_components(new_links.unionByName(components))

    set_components = distinct_df.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id"
    ).select("set_hash", "component_id")
    duplicate_aggs = expr(
        "min(doc_id) FILTER (WHERE n_shingles > 0) AS first_copy"
    ), expr("count(*) AS load")
    groups = (
        fingerprints.groupBy("set_hash")
        .agg(*duplicate_aggs)
        .join(set_components, "set_hash", "left")
    )
    return (
        look_up(
            fingerprints,
            groups.filter("load > 1 OR component_id IS NOT NULL"),
            "set_hash",
            xxhash64("doc_id"),
        )
        .selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, first_copy, doc_id) AS component_id",
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Keep only the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows without an id are dropped, and rows with the same id are deduplicated to the longest text.
    """
    duplicate_ids = stage(
        near_duplicate_groups(docs, sketcher).filter("NOT kept").select("doc_id")
    )
    retained_df = docs.filter("doc_id IS NOT NULL").join(
        duplicate_ids, "doc_id", "left_anti"
    )
    nested_df = retained_df.select(
        "doc_id", struct(*map(quoted, docs.columns)).alias("doc")
    )
    return top_n_per_key(
        nested_df, ["doc_id"], ["length(doc.text) DESC", "xxhash64(doc.text)"]
    ).select("doc.*")


def _hash_shingle_sets(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )


def _compute_fingerprints(
    batches: Iterable[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = sketcher.shingle_sets(batch["text"])
        minhashes = sketcher.minhashes(shingle_sets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_hash": _hash_shingle_sets(shingle_sets),
                "bands": to_list_array(sketcher.band_keys(minhashes)),
                "sketch": to_list_array(sketcher.odd_sketches(minhashes)),
            }
        )


def _compute_shingle_sets(
    batches: Iterable[pa.RecordBatch], sketcher: Sketcher
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = sketcher.shingle_sets(batch["text"])
        serialized = pa.array(
            [shingles.tobytes() for shingles in shingle_sets], pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "set_hash": _hash_shingle_sets(shingle_sets),
                "shingles": serialized,
            }
        )


def _find_shared_buckets(distinct_df: DataFrame) -> DataFrame:
    """Return the documents that share at least one LSH bucket with another, each with its shared `buckets`."""
    bands_df = distinct_df.selectExpr(
        "doc_id", "n_shingles", "posexplode(bands) AS (band, bucket)"
    )
    bucket_sizes = (
        bands_df.groupBy("bucket")
        .agg(expr("count(*) AS size"), expr("count(*) AS load"))
        .filter("size > 1")
    )
    shared_df = look_up(bands_df, bucket_sizes, "bucket", xxhash64("doc_id")).filter(
        "size > 1"
    )
    return shared_df.groupBy("doc_id", "n_shingles").agg(
        expr("collect_list(struct(band, bucket, size)) AS buckets")
    )


def _select_hub_probes(bucketed_df: DataFrame) -> DataFrame:
    """Return the members of oversized buckets, marking only each bucket's hub as a probe (`seeks`).

    The hub is the member with the largest total size across all its shared buckets.
    """
    total_size_sql = (
        "aggregate(buckets.size, 0L, (total, size) -> total + size) AS company"
    )
    members = bucketed_df.selectExpr(
        "*", "doc_id AS component_id", total_size_sql
    ).selectExpr("*", "inline(buckets)")
    oversized_df = members.filter(f"size > {CROWDED_BUCKET}")
    hub = expr("min_by(doc_id, (-company, doc_id)) AS hub")
    hubs = oversized_df.groupBy("bucket").agg(hub, expr("count(*) AS load"))
    return look_up(oversized_df, hubs, "bucket", xxhash64("doc_id")).selectExpr(
        *_MEMBER_COLUMNS, "doc_id = hub AS seeks"
    )


def _select_cross_component_probes(
    bucketed_df: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of multi-component buckets, marking those outside the largest component as probes (`seeks`)."""
    members = with_component(bucketed_df, components, "doc_id").selectExpr(
        "*", "inline(buckets)"
    )
    largest_component = expr("min_by(component_id, (-count, component_id)) AS largest")
    bucket_stats = (
        members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            largest_component,
            expr("count(*) > 1 AS is_divided"),
            expr("sum(count) AS load"),
        )
        .filter(col("is_divided") | is_hot_key())
    )
    multi_component_df = look_up(
        members.drop("buckets"), bucket_stats, "bucket", xxhash64("doc_id")
    ).filter("is_divided")
    return multi_component_df.selectExpr(
        *_MEMBER_COLUMNS, "component_id != largest AS seeks"
    )


def _find_verified_links(
    members: DataFrame, distinct_df: DataFrame, texts: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return verified links between the components of probes and those of other members of the same bucket.

    Shingles are recomputed only for documents in a pair that passes the sketch filter. Most tiles are tiny, so
    they are batched into packs of at most about one full tile's load, with at least one pack per core.
    """
    members, metrics = stage_with_metrics(
        members.selectExpr("*", "true AS hosts"), load=f"sum({_MEMBER_COST_SQL})"
    )
    num_packs = max(
        (metrics["load"] or 0) // TILE_LOAD,
        members.sparkSession.sparkContext.defaultParallelism,
    )
    tiled_df = (
        assign_tiles(members, ["bucket"], "doc_id", TILE_LOAD, _MEMBER_COST_SQL)
        .withColumn("pack", tile_bucket_key("bucket", num_packs))
        .join(distinct_df.drop("n_shingles"), "doc_id")
    )
    candidates = stage(
        tiled_df.groupBy("pack").applyInArrow(
            lambda pack: _filter_candidate_rows(pack, sketcher), tiled_df.schema
        )
    )
    candidate_texts = texts.join(
        stage(candidates.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    shingles_df = candidate_texts.mapInArrow(
        lambda batches: _compute_shingle_sets(batches, sketcher), _SHINGLE_SETS_SCHEMA
    )
    enriched_df = candidates.join(
        shingles_df.dropDuplicates(["doc_id", "set_hash"]), ["doc_id", "set_hash"]
    )
    return enriched_df.groupBy("pack").applyInArrow(
        lambda pack: _verify_candidates(pack, sketcher), _LINKS_SCHEMA
    )


def _iter_tile_pairs(pack: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of the probe (`seeks_here`) and target (`hosts_here`) pairs in each tile, in bounded batches."""
    buckets, tiles, is_probe, targets = columns_to_numpy(
        pack, "bucket", "tile", "seeks_here", "hosts_here"
    )
    tile_keys = np.unique(
        np.column_stack([buckets, tiles]), axis=0, return_inverse=True
    )[1].ravel()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(targets)
    targets = targets[np.argsort(tile_keys[targets])]
    starts = np.searchsorted(tile_keys[targets], tile_keys[probes])
    counts = np.searchsorted(tile_keys[targets], tile_keys[probes], "right") - starts
    for chunk in chunk_by_size(counts, _PAIR_BATCH_SIZE):
        yield np.repeat(probes[chunk], counts[chunk]), targets[
            concat_ranges(starts[chunk], counts[chunk])
        ]


def _iter_candidate_pairs(
    pack: pa.Table, sketcher: Sketcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs that pass the set-size and sketch filters. A pair is emitted only for its first matching band."""
    component_ids, is_probe, sizes, bands = columns_to_numpy(
        pack, "component_id", "seeks", "n_shingles", "band"
    )
    sketches = to_matrix(pack["sketch"], sketcher.sketch_words, np.int64)
    band_keys = to_matrix(pack["bands"], sketcher.band_count, np.int64)
    predicates = (
        lambda a, b: np.where(
            is_probe[b],
            component_ids[a] < component_ids[b],
            component_ids[a] != component_ids[b],
        ),
        lambda a, b: 100 * np.minimum(sizes[a], sizes[b])
        >= sketcher.threshold_percent * np.maximum(sizes[a], sizes[b]),
        lambda a, b: sketcher.similarity(sketches[a], sketches[b])
        >= sketcher.min_estimate,
        lambda a, b: (band_keys[a] == band_keys[b]).argmax(axis=1) == bands[a],
    )
    for probes, targets in _iter_tile_pairs(pack):
        for predicate in predicates:
            mask = predicate(probes, targets)
            probes, targets = probes[mask], targets[mask]
        yield probes, targets


def _filter_candidate_rows(pack: pa.Table, sketcher: Sketcher) -> pa.Table:
    """Return the rows of a pack that belong to at least one candidate pair in their tile."""
    is_candidate = np.zeros(len(pack), bool)
    for probes, targets in _iter_candidate_pairs(pack, sketcher):
        is_candidate[probes] = is_candidate[targets] = True
    return pack.filter(is_candidate)


def _verify_candidates(pack: pa.Table, sketcher: Sketcher) -> pa.Table:
    """Merge the components of pairs whose exact Jaccard similarity meets the threshold, skipping pairs already merged."""
    component_ids, sizes = columns_to_numpy(pack, "component_id", "n_shingles")
    encoded = pa.array(
        np.frombuffer(b"".join(pack["shingles"].to_pylist()), np.uint64)
    ).dictionary_encode()
    shingle_sets = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sizes), encoded.indices
    )
    in_probe_set = np.zeros(len(encoded.dictionary), bool)
    merged_ids = component_ids.copy()
    for probes, targets in _iter_candidate_pairs(pack, sketcher):
        distinct_probes, starts = np.unique(probes, return_index=True)
        for probe, candidates in zip(distinct_probes, np.split(targets, starts[1:])):
            candidates = candidates[merged_ids[candidates] != merged_ids[probe]]
            if not len(candidates):
                continue
            probe_shingles = shingle_sets[probe].values.to_numpy()
            in_probe_set[probe_shingles] = True
            hits = in_probe_set[shingle_sets.take(candidates).flatten().to_numpy()]
            in_probe_set[probe_shingles] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_similar = 100 * overlap >= sketcher.threshold_percent * (
                sizes[probe] + sizes[candidates] - overlap
            )
            if is_similar.any():
                ids_to_merge = np.append(
                    merged_ids[candidates[is_similar]], merged_ids[probe]
                )
                merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
    is_changed = merged_ids != component_ids
    return pa.table(
        {"node": component_ids[is_changed], "component_id": merged_ids[is_changed]}
    )
