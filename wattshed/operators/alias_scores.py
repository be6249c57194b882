"""Finds each record's best-matching alias pair within one slice of the similarity join.

Pairs are pruned by a cascade of cheap upper bounds: lengths, shared bigrams, then the longest common subsequence.
The expensive character similarity ratio is computed only for pairs that can still beat the record's best match.
"""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The score for a name whose words all occur in the other name, and the maximum score for a substring match.
CONTAINED_WORDS_SCORE = 0.96
SUBSTRING_CAP = 0.97

# Scores that round to the same multiple of this value are tied.
TIE_TOLERANCE = 1e-9

MATCHES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("record", "candidate", "alias", "candidate_alias", "match_rule"), pa.string()
    )
    | {"score": pa.float64()}
)

_WORD_BITS = 64


def best_matches(
    probes: pa.Table, entries: pa.Table, ours: np.ndarray, theirs: np.ndarray
) -> Iterator[dict]:
    """Yield each record's best candidate pair, provided its score is above 0 and reaches the record's `floor`.

    Both tables have `owner` and `alias` columns. Pair `n` is row `ours[n]` of `probes` and row `theirs[n]` of `entries`.
    """
    aliases = [side["alias"].to_pylist() for side in (probes, entries)]
    tokens = [[sorted(set(alias.split(" "))) for alias in side] for side in aliases]
    text_forms = [
        aliases,
        [[" ".join(alias_tokens) for alias_tokens in side] for side in tokens],
    ]
    token_scores = word_scores(*tokens, ours, theirs)
    record_ids = _dense_ranks(probes["owner"])[ours]
    record_thresholds = np.zeros(len(probes) + 1)
    np.maximum.at(
        record_thresholds,
        record_ids,
        np.maximum(
            probes["floor"].to_numpy()[ours], token_scores.clip(max=SUBSTRING_CAP)
        ),
    )
    thresholds = record_thresholds[record_ids] - 2 * TIE_TOLERANCE
    ratio_bounds = [
        ratio_upper_bounds(*texts, ours, theirs, thresholds) for texts in text_forms
    ]
    upper_bounds = np.maximum.reduce([token_scores, *ratio_bounds])

    def score_pair(pair: int) -> tuple[float, str]:
        a = aliases[0][ours[pair]]
        b = aliases[1][theirs[pair]]
        if a == b:
            return 1.0, "exact"
        score = float(token_scores[pair])
        for (left, right), bound in zip(text_forms, ratio_bounds):
            if bound[pair] > max(score, thresholds[pair]):
                score = max(
                    score,
                    SequenceMatcher(
                        None, left[ours[pair]], right[theirs[pair]], False
                    ).ratio(),
                )
        return (
            (min(score, SUBSTRING_CAP), "contains")
            if a in b or b in a
            else (score, "fuzzy")
        )

    # Each pair's sort key if it reached its upper bound: score descending, then candidate and aliases.
    tie_breakers = (
        _dense_ranks(entries["owner"])[theirs],
        _dense_ranks(probes["alias"])[ours],
        _dense_ranks(entries["alias"])[theirs],
    )
    sort_keys = np.column_stack(
        [-np.rint(upper_bounds / TIE_TOLERANCE).astype(np.int64), *tie_breakers]
    )
    candidates = np.flatnonzero((upper_bounds >= thresholds) & (upper_bounds > 0))
    candidates = candidates[
        np.lexsort([*sort_keys[candidates].T[::-1], record_ids[candidates]])
    ]
    for record_pairs in np.split(
        candidates, np.flatnonzero(np.diff(record_ids[candidates])) + 1
    ):
        best_key, best_match = [0], None
        for pair in record_pairs:
            bound_key = sort_keys[pair].tolist()
            if bound_key > best_key:
                break
            score, rule = score_pair(pair)
            if (
                score >= thresholds[pair]
                and (sort_key := [-round(score / TIE_TOLERANCE), *bound_key[1:]])
                < best_key
            ):
                best_key = sort_key
                best_match = (ours[pair], theirs[pair], rule, score)
        if best_match:
            i, j, *rule_and_score = best_match
            owners = probes["owner"][i].as_py(), entries["owner"][j].as_py()
            yield dict(
                zip(
                    MATCHES_SCHEMA.names,
                    (*owners, aliases[0][i], aliases[1][j], *rule_and_score),
                )
            )


def word_scores(
    left: Sequence[list], right: Sequence[list], ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Score each pair of word sets as the greater of its Dice coefficient and its discounted overlap coefficient."""
    overlap = _intersection_sizes(left, right, ours, theirs)
    len_a = _lengths(left)[ours]
    len_b = _lengths(right)[theirs]
    return np.maximum(
        2 * overlap / (len_a + len_b),
        CONTAINED_WORDS_SCORE * (overlap / np.minimum(len_a, len_b)),
    )


def ratio_upper_bounds(
    left: Sequence[str],
    right: Sequence[str],
    ours: np.ndarray,
    theirs: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each pair's similarity ratio, tightened only while it still reaches its threshold."""
    len_a = _lengths(left)[ours]
    len_b = _lengths(right)[theirs]
    max_matches = np.minimum(len_a, len_b)
    for bound_fn in (_bigram_match_bounds, _lcs_lengths):
        candidates = np.flatnonzero(2 * max_matches >= thresholds * (len_a + len_b))
        max_matches[candidates] = np.minimum(
            max_matches[candidates],
            bound_fn(left, right, ours[candidates], theirs[candidates]),
        )
    return 2 * max_matches / (len_a + len_b)


def _lengths(items: Sequence) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def _dense_ranks(column: pa.ChunkedArray) -> np.ndarray:
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64)


def _intersection_sizes(
    left: Sequence[Iterable[Hashable]],
    right: Sequence[Iterable[Hashable]],
    ours: np.ndarray,
    theirs: np.ndarray,
) -> np.ndarray:
    """Count the distinct items shared by each pair, using bitsets with one bit per distinct right-side item."""
    item_bits: dict[Hashable, int] = {}
    right_bitsets = [
        sum({item_bits.setdefault(item, 1 << len(item_bits)) for item in items})
        for items in right
    ]
    left_bitsets = [sum({item_bits.get(item, 0) for item in items}) for items in left]
    width = len(item_bits) // _WORD_BITS + 1
    a, b = (
        np.frombuffer(b"".join(n.to_bytes(8 * width) for n in side), np.uint64)
        for side in (left_bitsets, right_bitsets)
    )
    return sum(
        np.bitwise_count(a[k::width][ours] & b[k::width][theirs]).astype(np.int64)
        for k in range(width)
    )


def _bigram_match_bounds(
    left: Sequence[str], right: Sequence[str], ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Bound the matched characters `m`: with both ends padded, a pair shares at least `3m + 1 - len_a - len_b` bigrams."""
    bigrams = [
        [set(pairwise(f"\0{text}\0")) for text in side] for side in (left, right)
    ]
    len_a = _lengths(left)[ours]
    len_b = _lengths(right)[theirs]
    repeats = (
        np.minimum(
            len_a - _lengths(bigrams[0])[ours], len_b - _lengths(bigrams[1])[theirs]
        )
        + 1
    )
    return (
        _intersection_sizes(*bigrams, ours, theirs) + repeats + len_a + len_b - 1
    ) // 3


def _lcs_lengths(
    left: Sequence[str], right: Sequence[str], ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """Compute the LCS length of all pairs at once (Hyyrö, "Bit-parallel LCS-length computation", 2004).

    Uses one bit per left character. Characters that do not fit in a machine word count as matched.
    """
    left_lengths = _lengths(left)
    right_lengths = _lengths(right)
    code_points = np.frombuffer("".join([*left, *right]).encode("utf-32-le"), "<u4")
    alphabet, char_ids = np.unique(code_points, return_inverse=True)
    offsets = np.cumsum([0, *left_lengths, *right_lengths])
    text_ids = np.repeat(np.arange(len(left_lengths)), left_lengths)
    positions = (np.arange(len(text_ids)) - offsets[text_ids]).astype(np.uint64)
    masks = np.zeros((len(left_lengths), len(alphabet)), np.uint64)
    np.bitwise_or.at(
        masks,
        (text_ids, char_ids[: len(text_ids)]),
        np.where(positions < _WORD_BITS, 1 << positions % _WORD_BITS, 0),
    )

    order = np.argsort(right_lengths[theirs])
    sorted_lengths = right_lengths[theirs][order]
    left_ids = ours[order]
    right_offsets = offsets[len(left_lengths) + theirs[order]]
    bit_vectors = ~np.zeros(len(order), np.uint64)
    for position in range(sorted_lengths.max(initial=0)):
        active = slice(np.searchsorted(sorted_lengths, position, "right"), None)
        match_bits = (
            bit_vectors[active]
            & masks[left_ids[active], char_ids[right_offsets[active] + position]]
        )
        bit_vectors[active] = (bit_vectors[active] + match_bits) | (
            bit_vectors[active] - match_bits
        )
    lcs_lengths = np.maximum(left_lengths[ours] - _WORD_BITS, 0)
    lcs_lengths[order] += np.bitwise_count(~bit_vectors)
    return lcs_lengths
