"""Tests for staging, salted lookup joins, tiling and connected components."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from tests.llm.support import reference_components
from tests.support import rows
from wattshed.llm.arrays import chunk_by_size, argsort_hashes, hash_words, split_words
from wattshed.llm.blobs import compress, decompress, from_varints, to_varints
from wattshed.llm.components import connected_components
from wattshed.llm.inputs import prepare_texts
from wattshed.llm.skew import look_up
from wattshed.llm.staging import stage_with_metrics
from wattshed.llm.tiles import assign_tiles
from wattshed.session import get_shared_dir


def test_staging_writes_to_shared_dir_and_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    staged_df, metrics = stage_with_metrics(spark.range(10), total="sum(id)")
    assert metrics == {"total": 45} and staged_df.count() == 10
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert spark.conf.getAll == original_conf


def test_split_words_splits_on_ascii_whitespace_only():
    actual = split_words(
        pa.array(["skipped", "", " a\tb\x0b\r\nc\xa0d\x1ce ", " "])[1:]
    )
    assert (actual.values.to_pylist(), actual.offsets.tolist()) == (
        ["a", "b", "c\xa0d\x1ce"],
        [0, 0, 3, 3],
    )


def test_word_hashes_are_case_insensitive_and_distinct_at_any_length():
    spellings = ["é" * n + suffix for n in range(40) for suffix in ("a", "b", "a\x00")]
    hashes, offsets = hash_words(
        pa.array(["", "\t".join(spellings), " ".join(spellings).replace("a", "A"), " "])
    )
    assert offsets.tolist() == [0, 0, 120, 240, 240]
    assert len(set(hashes)) == 120 and (hashes[:120] == hashes[120:]).all()


def test_argsort_hashes_is_stable_even_when_only_low_bits_differ():
    for limit in (50, 1 << 64):
        hashes = np.tile(np.random.default_rng(0).integers(0, limit, 500, np.uint64), 2)
        assert (argsort_hashes(hashes)[0] == np.argsort(hashes, kind="stable")).all()


def test_varints_and_compression_round_trip_integers_of_any_size():
    numbers = np.array([0, 1, 127, 128, 0, 16_383, 16_384, 2**63 - 1, 300, 5])
    encoded = to_varints(numbers, np.array([0, 4, 4, 8, 10]))
    assert (
        from_varints(pa.chunked_array([encoded[2:], encoded[:2]])).tolist()
        == np.roll(numbers, -4).tolist()
    )
    assert from_varints(pa.chunked_array([encoded[3:]])).tolist() == [300, 5]
    assert decompress(compress(numbers)).tolist() == numbers.tolist()


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic invalid UTF-8 byte sequence.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS string) AS text")
    assert rows(prepare_texts(invalid_df)) == [(1, "a\N{REPLACEMENT CHARACTER}")]


def test_tiles_cover_each_query_candidate_pair_once_with_bounded_size(frame):
    members = [("hot", n, n % 3 > 0, n % 2 == 0) for n in range(300)] + [
        ("small", n, True, True) for n in range(3)
    ]
    assignments = assign_tiles(
        frame(members, "g string, id long, seeks boolean, hosts boolean"),
        ["g"],
        "id",
        20,
    ).collect()
    tiles = defaultdict(list)
    for row in assignments:
        tiles[row.g, row.tile].append(row)
    pairs = (pair for tile in tiles.values() for pair in product(tile, tile))
    pair_counts = Counter(
        (a.g, a.id, b.id) for a, b in pairs if a.seeks_here and b.hosts_here
    )
    assert pair_counts == {
        (a[0], a[1], b[1]): 1
        for a, b in product(members, members)
        if a[0] == b[0] and a[2] and b[3]
    }
    assert max(map(len, tiles.values())) < 70 and len(tiles["small", 0]) == 3


def test_connected_components_match_reference_on_chain_star_and_random_edges(frame):
    rng = random.Random(1)
    edges = (
        list(pairwise(rng.sample(range(-100, 100), 200)))
        + [(900, n) for n in range(600, 900)] * 2
    )
    edges += [
        (rng.randrange(200, 500), rng.randrange(200, 500)) for _ in range(160)
    ] + [(5000, 5000)]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(frame(edges, "a long, b long"))
    assert rows(actual_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_lookup_spreads_hot_key_across_partitions(unaided):
    skewed_df = unaided.range(4000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 500) AS key"
    )
    lookup_df = (
        skewed_df.filter("key < 400")
        .groupBy("key")
        .agg(expr("count(*) AS load"), expr("-key AS value"))
    )
    actual = (
        look_up(skewed_df, lookup_df, "key", xxhash64("id"), 50)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in actual) == list(range(4000))
    assert all(row.value == (-row.key if row.key < 400 else None) for row in actual)
    assert max(Counter(row.task for row in actual).values()) < 1000
