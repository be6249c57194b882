"""Test that a hot key in half of the rows does not skew the operators' joins, with auto-broadcast and AQE disabled."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import words
from tests.support import rows
from wattshed.llm import (
    components,
    near_duplicates,
    secret_ledger,
    similar_vectors,
    skew,
    tiles,
)
from wattshed.session import small_frame

# Without salting, one of the eight tasks would receive more than half of the rows.
MAX_TASK_SHARE = 0.3


@pytest.fixture
def shares(monkeypatch):
    """Record the largest fraction of rows in one partition, per join key, for joins of at least 500 rows."""
    max_share_by_key = {}

    def look_up_spy(df, lookup, key, spread_by):
        joined_df = skew.look_up(df, lookup, key, spread_by)
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(partition_sizes) >= 500:
            key_name = key if isinstance(key, str) else key[0]
            max_share_by_key[key_name] = max(
                max_share_by_key.get(key_name, 0),
                max(partition_sizes) / sum(partition_sizes),
            )
        return joined_df

    monkeypatch.setattr(skew, "LOAD_PER_SALT", 10)
    for module in (components, near_duplicates, secret_ledger, similar_vectors, tiles):
        monkeypatch.setattr(module, "look_up", look_up_spy)
    return max_share_by_key


def test_connected_components_avoid_skew_on_max_id_hub_and_its_root(unaided, shares):
    edges_df = unaided.range(1000).selectExpr("id", "5000L AS hub")
    assert rows(components.connected_components(edges_df)) == [
        (node, 0) for node in (*range(1, 1000), 5000)
    ]
    assert set(shares) == {"node", "parent"} and max(shares.values()) < MAX_TASK_SHARE


def test_tiling_avoids_skew_on_large_group(unaided, shares):
    members_df = unaided.range(1000).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS g", "true AS seeks", "true AS hosts"
    )
    assert (
        tiles.assign_tiles(members_df, ["g"], "id", 100).filter("seeks_here").count()
        == 500 * 5 + 500
    )
    assert shares["g"] < MAX_TASK_SHARE


def test_deduplication_avoids_skew_on_exact_duplicates_near_duplicates_and_null_texts(
    unaided, shares
):
    common_prefix = " ".join(words(150, 0))
    duplicate_text = " ".join(words(30, 1))
    texts = (
        [f"{common_prefix} ending{n}" for n in range(300)]
        + [duplicate_text] * 600
        + [None] * 600
    )
    docs = small_frame(unaided, enumerate(texts), "doc_id long, text string")
    actual = rows(
        near_duplicates.near_duplicate_groups(docs).select("doc_id", "component_id")
    )
    assert actual == list(enumerate([0] * 300 + [300] * 600 + list(range(900, 1500))))
    assert {"bucket", "set_hash"} <= set(shares) and max(
        shares.values()
    ) < MAX_TASK_SHARE


def test_vector_grouping_avoids_skew_on_duplicate_and_null_vectors(unaided, shares):
    vectors_df = unaided.range(1000).selectExpr(
        "id AS vec_id", "if(id % 2 = 0, array(1D, 2D), NULL) AS embedding"
    )
    actual = rows(similar_vectors.similar_vector_groups(vectors_df))
    assert actual == [
        (n, 0, n, True) if n % 2 else (n, 499, 0, n == 0) for n in range(1000)
    ]
    assert shares["content"] < MAX_TASK_SHARE


def test_redaction_avoids_skew_on_duplicate_blobs_with_unhashable_columns(
    unaided, shares
):
    # Fake credential for testing.
    text_expr = "if(id % 2 = 0, 'token=madeup-madeup-1', 'plain') AS text"
    docs = unaided.range(1000).selectExpr(
        "id", text_expr, "map('a', id) AS tags", "id AS salt", "id AS `a``b`"
    )
    actual = rows(secret_ledger.redact_secrets(docs).select("id", "text", "salt"))
    assert actual == [
        (n, "plain" if n % 2 else "token=[SECRET]", n) for n in range(1000)
    ]
    assert shares["blob_id"] < MAX_TASK_SHARE
