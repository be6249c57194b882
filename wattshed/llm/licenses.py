"""Detects license statements with ordered signature rules, using only native DataFrame operations.

A keyword prefilter limits each text to the rules whose keywords it contains, so most texts skip signature
matching entirely. Overlapping detections are resolved by priority and containment.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from wattshed.llm.inputs import sanitize_text

MAX_PRIORITY = 3

# A word is a run of any characters except ASCII control characters, spaces and punctuation.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_RULE_SCHEMA = "struct<rule int, label string, priority int, keywords array<string>, pattern string>"


@dataclass(frozen=True)
class Signature:
    """A rule that assigns `label` when its Java regular expression matches a text's words, joined by single spaces."""

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def load_default_signatures() -> list[Signature]:
    """Load the rules from `license_signatures.txt` in file order. The file's header documents them."""
    lines = (
        files(__package__)
        .joinpath("license_signatures.txt")
        .read_text("utf-8")
        .splitlines()
    )
    fields = (
        line.split(maxsplit=3) for line in lines if line and not line.startswith("#")
    )
    return [
        Signature(
            label,
            int(priority),
            tuple(keywords.split("|")),
            _expand_placeholders(pattern),
        )
        for label, priority, keywords, pattern in fields
    ]


def detect_licenses(
    docs: DataFrame, signatures: Sequence[Signature] | None = None
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, all `detections`, and the resulting `labels` and `score`.

    A detection has `first_word` and `end_word` (zero-based, end exclusive), `rule` (its signature's index), `label`,
    `priority` and `suppressed`. It is suppressed if it overlaps a detection of higher priority or is contained in
    one of equal priority; for identical spans, the earlier rule wins. `labels` lists the unsuppressed labels in
    sorted order, and `score` is the highest priority as a fraction of `MAX_PRIORITY`, or 0 if nothing matches.

    A null text is treated as empty, and long texts are scanned in full. Rows with the same id (including null) and
    the same text are deduplicated. Other columns are ignored.
    """
    signatures = load_default_signatures() if signatures is None else signatures
    matches = _find_matches(docs, signatures)
    resolved = matches.withColumn(
        "suppressed", _is_suppressed(sorted({rule.priority for rule in signatures}))
    )
    detection = struct(
        "first_word", "end_word", "rule", "label", "priority", "suppressed"
    )
    return (
        resolved.groupBy("doc_id", "version", "n_words")
        .agg(
            sort_array(collect_set(when(col("rule").isNotNull(), detection))).alias(
                "detections"
            ),
            expr(
                "sort_array(collect_set(label) FILTER (WHERE NOT suppressed)) AS labels"
            ),
            expr(f"least(coalesce(max(priority), 0) / {MAX_PRIORITY}, 1) AS score"),
        )
        .drop("version")
    )


def _expand_placeholders(pattern: str) -> str:
    def expand_version(match: re.Match) -> str:
        return f"(?:version |ver |v ?)?{match[1]}" + (
            "(?: 0)?" if match[2] == "0" else f" {match[2]}"
        )

    return re.sub(
        r"<(\d+)\.(\d+)>", expand_version, pattern.replace("<lic>", "licen[cs]e")
    )


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    """Return the rules as a single array literal."""
    rules = [
        vars(signature)
        | {"rule": index, "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])"}
        for index, signature in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rules)), f"array<{_RULE_SCHEMA}>")


def _find_matches(docs: DataFrame, signatures: Sequence[Signature]) -> DataFrame:
    """Return one row per match, plus a row with a null `rule` for each document without matches.

    Words never contain angle brackets, so wrapping a rule's matches in them marks their first and last words.
    """
    keywords = lit(
        sorted({keyword for signature in signatures for keyword in signature.keywords})
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    # Unicode lowercasing is faster than ASCII-only; it preserves word boundaries and the prefilter loses no matches.
    tokenized = texts.withColumn(
        "words", regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0)
    )
    # Exploding a one-element array evaluates the keyword intersection once instead of inside every later lambda.
    with_keywords = tokenized.select(
        "doc_id",
        "text",
        size("words").cast("long").alias("n_words"),
        explode(array(array_intersect("words", keywords))).alias("present"),
    )
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    normalized_text = array_join(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), " "
    )
    candidate_rules = F.filter(
        _build_rules_literal(signatures),
        lambda rule: arrays_overlap(rule.keywords, "present"),
    )
    has_keywords = size("present") > 0
    prepared = with_keywords.select(
        "doc_id",
        "n_words",
        xxhash64("text").alias("version"),
        when(has_keywords, candidate_rules).alias("due"),
        explode(array(when(has_keywords, normalized_text))).alias("normal"),
    )
    marked = prepared.selectExpr(
        "*", "inline_outer(filter(due, r -> normal RLIKE r.pattern))"
    ).withColumn("marked", expr("split(regexp_replace(normal, pattern, '<$0>'), ' ')"))
    starts = "array_compact(transform(marked, (word, i) -> if(startswith(word, '<'), i, NULL)))"
    ends = "array_compact(transform(marked, (word, i) -> if(endswith(word, '>'), i + 1, NULL)))"
    spans = f"inline_outer(arrays_zip({starts}, {ends})) AS (first_word, end_word)"
    return marked.selectExpr(
        "doc_id", "version", "n_words", "rule", "label", "priority", spans
    )


def _is_suppressed(priorities: Sequence[int]) -> Column:
    """Flag suppressed detections using a forward and a backward window, with running span bounds per priority."""
    doc_window = Window.partitionBy("doc_id", "version")
    forward_window = doc_window.orderBy("first_word", desc("end_word"), "rule")
    backward_window = doc_window.orderBy(desc("first_word"))
    span_key = struct("end_word", -col("first_word"), -col("rule"))
    suppressed = lit(False)
    for priority in priorities:
        is_same_priority = col("priority") == priority
        is_higher_priority = col("priority") > priority
        is_contained = (
            F.max(when(is_same_priority, span_key)).over(forward_window) > span_key
        )
        overlaps_preceding = F.max(when(is_higher_priority, col("end_word"))).over(
            forward_window
        ) > col("first_word")
        overlaps_following = F.min(when(is_higher_priority, col("first_word"))).over(
            backward_window
        ) < col("end_word")
        suppressed |= is_same_priority & (
            is_contained | overlaps_preceding | overlaps_following
        )
    return coalesce(suppressed, lit(False))
