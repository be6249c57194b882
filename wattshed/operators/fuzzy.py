"""Exact similarity join of misspelt place names to a dictionary, entirely in the JVM.

The similarity score of two names is `200 * LCS / (length + length)`, rounded, where LCS is the length of the
longest common subsequence of their sorted words. A threshold on the score bounds the number of insertions and
deletions between them, and each edit affects at most one of a name's disjoint chunks. A name with a budget of
`edits` therefore shares at least one of any `edits + 1` chunks with every entry it can match. Joining on
its rarest chunks loses no matches and avoids frequent join keys from common words such as `PUERTO`
(Qin et al., "Efficient exact edit similarity query processing with the asymmetric signature
scheme", 2011).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wattshed.functions.text import name_join_key, sort_words
from wattshed.operators.joins import top_n_per_key

DEFAULT_THRESHOLD = 95

# At most `distance` characters of a name are unmatched. With that much padding between the entry's characters,
# the edit distance to the padded entry is exactly its length minus the LCS length.
_PADDED_ENTRY = "regexp_replace(entry_text, '', repeat('#', distance))"
_LCS_LENGTH = f"(length({_PADDED_ENTRY}) - levenshtein(text, {_PADDED_ENTRY}))"
_SCORE = f"CAST(rint(200 * {_LCS_LENGTH} / (length(text) + length(entry_text))) AS int)"


def best_dictionary_match(
    names: DataFrame, dictionary: DataFrame, threshold: int = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return `name, entry, score` for each name whose best match scores at least `threshold`.

    `names` holds distinct spellings in the `name` column, and `dictionary` holds name join keys in the `entry` column.
    Ties go to the smallest entry.
    """
    if not 1 <= threshold <= 100:
        raise ValueError("the threshold is a score from 1 to 100")
    max_dissimilarity = 1 - (threshold - 0.5) / 100
    edits_per_character = 2 * max_dissimilarity / (1 - max_dissimilarity) + 1e-9
    ngram_size = min(8, max(1, int(1 / (2 * edits_per_character))))

    def ngrams_expr(text_col: str, step: int) -> str:
        starts = (
            f"sequence(1, greatest(1, length({text_col}) - {ngram_size - 1}), {step})"
        )
        return f"inline(transform({starts}, start -> struct(start, substring({text_col}, start, {ngram_size}))))"

    entry_ngrams = dictionary.withColumn("entry_text", sort_words("entry")).selectExpr(
        "entry", "entry_text", f"{ngrams_expr('entry_text', 1)} AS (entry_start, piece)"
    )
    name_chunks = names.withColumn(
        "text", sort_words(name_join_key("name"))
    ).selectExpr(
        "name",
        "text",
        f"CAST(length(text) * {edits_per_character}D AS int) AS edits",
        f"{ngrams_expr('text', ngram_size)} AS (start, piece)",
    )
    frequency_rank = (
        "row_number() OVER (PARTITION BY name ORDER BY count NULLS FIRST, start)"
    )
    rarest_chunks = (
        name_chunks.join(entry_ngrams.groupBy("piece").count(), "piece", "left")
        .withColumn("rarity", expr(frequency_rank))
        .filter("rarity <= edits + 1 AND piece != ''")
    )
    scored_candidates = (
        rarest_chunks.join(entry_ngrams, "piece")
        .filter(
            "abs(start - entry_start) <= edits AND abs(length(text) - length(entry_text)) <= edits"
        )
        .select("name", "text", "edits", "entry", "entry_text")
        .distinct()
        .withColumn(
            "distance", expr("nullif(levenshtein(text, entry_text, edits), -1)")
        )
        .selectExpr("name", "entry", f"{_SCORE} AS score")
    )
    return top_n_per_key(
        scored_candidates, ["name"], ["score DESC NULLS LAST", "entry"]
    ).filter(f"score >= {threshold}")
