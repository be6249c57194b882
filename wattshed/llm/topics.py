"""Assigns topics to an unlabelled corpus by clustering hashed terms, using only the DataFrame API.

Each text's distinct long words are projected onto 64 random directions, one per hash bit. Thresholding each
projection at the language's mean gives a SimHash, whose Hamming distances track the cosine distances of the centred
term vectors (Charikar, 2002). Lloyd's algorithm then clusters the SimHashes, with bitwise majorities as centroids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    spark_partition_id,
    struct,
    xxhash64,
)

from wattshed.llm.inputs import sanitize_text, quoted
from wattshed.llm.skew import look_up
from wattshed.llm.staging import stage

_BITS = range(64)

# Clustering stops once an iteration reduces the total distance by less than this fraction.
_TOLERANCE = 0.002


def with_topics(
    docs: DataFrame, num_topics: int = 8, language_col: str | None = None
) -> DataFrame:
    """Add or replace `topic`, a cluster ID below `num_topics` shared by texts with similar vocabularies.

    If `language_col` is given, texts are centred on their language's mean, so that topics do not simply mirror
    the language. Texts are not truncated, and duplicates count once. A null or empty text, or one without long
    words, gets a null topic. All rows and other columns are preserved.
    """
    group_key = xxhash64(col(quoted(language_col)) if language_col else lit(0)).alias(
        "group"
    )
    content_key = xxhash64(sanitize_text(), group_key).alias("content")
    words = array_distinct(
        regexp_extract_all(lower(sanitize_text()), lit(r"\p{L}{6,}"), 0)
    )
    terms = docs.select(content_key, group_key, words.alias("words")).selectExpr(
        "content", "group", "posexplode(words)"
    )
    hashes_by_text = terms.selectExpr(
        "content", "group", "pos", "xxhash64(col) AS hash"
    ).groupBy("content", "group")
    copy_count = expr("count_if(pos = 0) AS load")
    vectors = stage(
        hashes_by_text.agg(
            _aggregate_per_bit("float(sum(getbit(hash, {})) / count(*))"), copy_count
        )
    )
    means = stage(
        vectors.groupBy("group").agg(
            _aggregate_per_bit("avg(vector[{}])").alias("mean")
        )
    )
    simhash_sql = "aggregate(sequence(0, 63), 0L, (bits, i) -> bits | shiftleft(bigint(vector[i] > mean[i]), i)) AS simhash"
    simhashes = stage(
        vectors.join(means, "group").selectExpr("content", "load", simhash_sql)
    )
    assignments = simhashes.select(
        "content",
        "load",
        _nearest_centroid(_fit_centroids(simhashes, num_topics))["topic"].alias(
            "topic"
        ),
    )
    keyed_docs = docs.drop("topic").select(content_key, struct("*").alias("doc"))
    return look_up(keyed_docs, assignments, "content", spark_partition_id()).select(
        "doc.*", "topic"
    )


def _aggregate_per_bit(sql_template: str) -> Column:
    return expr(f"array({', '.join(map(sql_template.format, _BITS))}) AS vector")


def _nearest_centroid(centroids: list[int]) -> Column:
    candidates = (
        f"struct(bit_count(simhash ^ {centroid}L) AS distance, {i} AS topic)"
        for i, centroid in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(candidates)}))")


def _init_centroids(simhashes: DataFrame, num_topics: int) -> list[int]:
    """Pick initial centroids by farthest-first traversal (Gonzalez, 1985), so that every distinct topic gets one."""
    centroids = []
    for _ in range(num_topics):
        distance_key = struct(
            _nearest_centroid(centroids or [0])["distance"], "simhash"
        )
        centroids.append(
            simhashes.select(F.max(distance_key)["simhash"]).first()[0] or 0
        )
    return centroids


def _fit_centroids(simhashes: DataFrame, num_topics: int) -> list[int]:
    """Fit centroids with Lloyd's algorithm. The total distance never increases, so the loop terminates."""
    centroids = _init_centroids(simhashes, num_topics)
    previous_distance = float("inf")
    while True:
        by_topic = simhashes.select(
            "simhash", inline(array(_nearest_centroid(centroids)))
        ).groupBy("topic")
        clusters = sorted(
            by_topic.agg(
                F.sum("distance"),
                _aggregate_per_bit("2 * sum(getbit(simhash, {})) > count(*)"),
            ).collect()
        )
        total_distance = sum(cluster_distance for _, cluster_distance, _ in clusters)
        if total_distance >= previous_distance * (1 - _TOLERANCE) or not clusters:
            return centroids
        centroids = [
            sum(bit << i for i, bit in enumerate(bits)) - (bits[-1] << 64)
            for *_, bits in clusters
        ]
        previous_distance = total_distance
