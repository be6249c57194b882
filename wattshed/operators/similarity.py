"""Exact top-1 similarity join on names that never materialises the candidate pairs as rows.

Candidate aliases are entries in an inverted index, with long posting lists split by alias length. Record aliases
probe the relevant lists, and `alias_scores` picks each record's best match in each. The search runs in two passes,
and a record's first-pass score becomes the threshold (`floor`) that prunes most lengths in the second:

1. Word pass. A pair that shares a word besides its token is blocked on the token and that word. Pairs that share
   only their token score the same for a given word count, so one representative entry per word count is enough.
2. Character pass. A pair is blocked on its token, and only compared if its lengths allow a ratio of at least `floor`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from wattshed.operators.alias_scores import MATCHES_SCHEMA, TIE_TOLERANCE, best_matches
from wattshed.operators.joins import broadcast_if_small, union_by_name
from wattshed.session import checkpoint, get_task_count

# Target number of index entries and probes per match cell. A side that exceeds its target is split.
CELL_ENTRIES = 256
CELL_PROBES = 1024

# Maximum ratio of longest to shortest length within one band of a long posting list.
_BAND_RATIO = 1.1
_SLICE_ROWS = 2048

_WORDS = "array_distinct(split(alias, ' '))"
_WORDS_LENGTH = f"length(array_join({_WORDS}, ' '))"


def best_alias_match(records_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Return each record's best `candidate` with `alias, candidate_alias, score, match_rule`, if any scores above 0.

    `records_df` has `record, aliases, tokens` and `candidates_df` has `candidate, aliases, tokens`. Every candidate
    that shares a token with a record is considered, with no limit. Equal aliases score 1 (`exact`). Other pairs take
    the maximum of two word overlaps and two character ratios, one on the names and one on their sorted words.
    If one alias contains the other the score is capped (`contains`), otherwise the rule is `fuzzy`. Ties are broken
    by the smallest candidate, then the smallest aliases.
    """
    probes_df = _explode_by_token(records_df, "record")
    entries_df = _explode_by_token(candidates_df, "candidate")
    word_pair_key = expr(
        f"explode(transform(array_remove({_WORDS}, key), word -> key || ' ' || word))"
    )
    representatives = entries_df.where(f"array_contains({_WORDS}, key)").groupBy(
        "key", expr(f"size({_WORDS})")
    )
    representatives = representatives.agg(
        expr("min(struct(owner, alias)) AS least")
    ).select("key", "least.*")
    word_matches_df = _find_matches(
        union_by_name(
            [probes_df, probes_df.withColumn("key", word_pair_key)]
        ).withColumn("floor", lit(0.0)),
        union_by_name([representatives, entries_df.withColumn("key", word_pair_key)]),
    )
    word_matches_df = checkpoint(_best_match_per_record(word_matches_df))
    thresholds_df = word_matches_df.selectExpr("record", "score AS floor")
    with_threshold_df = records_df.join(thresholds_df, "record", "left").fillna(
        {"floor": 0.0}
    )
    return _best_match_per_record(
        word_matches_df.unionByName(
            _find_matches(
                _explode_by_token(with_threshold_df, "record", "floor"), entries_df
            )
        )
    )


def assign_match_cells(probes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Assign probes and index entries to match cells of bounded size.

    A probe shares a cell with every entry of its `key` that could reach its `floor`. Most posting lists fit in one
    cell. A long list is split into length bands and each band into hash buckets, and the probes of a hot key are
    salted. Only these few skewed keys need a lookup.
    """

    def length_to_band(length: str) -> str:
        return f"floor(log({_BAND_RATIO}, greatest({length}, 1)))"

    banded_df = entries_df.selectExpr(
        "*",
        f"array_distinct(array({length_to_band('length(alias)')}, {length_to_band(_WORDS_LENGTH)})) AS bands",
    )
    all_keys_df = union_by_name(
        [banded_df.selectExpr("key", "explode(bands) AS band"), probes_df.select("key")]
    )
    counts_by_key = all_keys_df.groupBy("key", "band").count().groupBy("key")
    key_stats_df = counts_by_key.agg(
        expr(f"ceil(sum(count) FILTER (WHERE band IS NULL) / {CELL_PROBES}) AS salts"),
        expr(
            f"ceil(max(count) FILTER (WHERE band IS NOT NULL) / {CELL_ENTRIES}) AS parts"
        ),
        expr(f"sum(count) FILTER (WHERE band IS NOT NULL) > {CELL_ENTRIES} AS is_long"),
        expr("collect_list(band) AS filled"),
    )
    skewed_keys_df = broadcast_if_small(
        key_stats_df.where("salts > 1 OR is_long").fillna(0)
    )

    def replicate_rows(
        df: DataFrame, bands_expr: str, replica_count_col: str
    ) -> DataFrame:
        joined_df = (
            df.join(skewed_keys_df, "key", "left")
            .fillna(1, ["salts", "parts"])
            .where("salts * parts > 0")
        )
        exploded_df = joined_df.withColumn(
            "band", expr(f"explode(IF(is_long, {bands_expr}, array(0L)))")
        )
        return exploded_df.withColumn(
            "copy", expr(f"explode(sequence(0L, {replica_count_col} - 1))")
        )

    # Length filter: a ratio of f requires the shorter string to be at least f / (2 - f) of the longer one's length.
    min_length_ratio = (
        f"greatest((floor - {2 * TIE_TOLERANCE}D) / (2 - floor), {TIE_TOLERANCE}D)"
    )
    band_filter = f"band BETWEEN {length_to_band(f'{_WORDS_LENGTH} * {min_length_ratio}')} AND {length_to_band(f'length(alias) / {min_length_ratio}')}"
    entry_cells_df = replicate_rows(banded_df, "bands", "salts").selectExpr(
        "key",
        "xxhash64(key, band, pmod(xxhash64(owner), parts), copy) AS cell",
        "owner",
        "alias",
    )
    probe_cells_df = replicate_rows(
        probes_df, f"filter(filled, band -> {band_filter})", "parts"
    ).selectExpr(
        "key",
        "xxhash64(key, band, copy, pmod(xxhash64(owner), salts)) AS cell",
        "owner",
        "alias",
        "floor",
    )
    return union_by_name([entry_cells_df, probe_cells_df])


def _explode_by_token(names_df: DataFrame, id_col: str, *keep: str) -> DataFrame:
    tokens_df = names_df.selectExpr(
        f"{id_col} AS owner", "aliases", "explode(tokens) AS key", *keep
    )
    return tokens_df.selectExpr(
        "key", "owner", "explode(aliases) AS alias", *keep
    ).where("alias != ''")


def _find_matches(probes_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    partitioned_df = assign_match_cells(probes_df, entries_df).repartition(
        get_task_count(probes_df.sparkSession), "cell"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "cell", expr("floor IS NOT NULL"), "owner"
    )
    return sorted_df.mapInArrow(_match_cell_batches, from_arrow_schema(MATCHES_SCHEMA))


def _match_cell_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match probes against the entries of their cell, one slice at a time.

    Rows are sorted by cell with entries first, so only the entries of a slice's last cell carry over to the next.
    """
    carryover = []
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            table = pa.Table.from_batches(
                [*carryover, batch[start : start + _SLICE_ROWS]]
            )
            entries = table.filter(table["floor"].is_null())
            probes = table.filter(table["floor"].is_valid())
            carryover = entries.filter(
                pc.equal(entries["cell"], table["cell"][-1])
            ).to_batches()
            probes = probes.filter(
                pc.is_in(probes["cell"], entries["cell"].combine_chunks())
            )
            entries = entries.filter(
                pc.is_in(entries["cell"], probes["cell"].combine_chunks())
            )
            if len(probes):
                pair_indices = np.nonzero(
                    probes["cell"].to_numpy()[:, None] == entries["cell"].to_numpy()
                )
                yield pa.RecordBatch.from_pylist(
                    list(best_matches(probes, entries, *pair_indices)), MATCHES_SCHEMA
                )


def _best_match_per_record(matches_df: DataFrame) -> DataFrame:
    sort_key = (
        f"struct(-rint(score / {TIE_TOLERANCE}D), candidate, alias, candidate_alias)"
    )
    best_match = expr(
        f"min_by(struct(candidate, alias, candidate_alias, score, match_rule), {sort_key}) AS winner"
    )
    return matches_df.groupBy("record").agg(best_match).select("record", "winner.*")
