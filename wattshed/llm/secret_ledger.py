"""Incrementally scans file versions for secrets, applying each rule to each distinct text only once.

Texts are content-addressed by SHA-256. A ledger records the rule versions each blob has been scanned with
and their findings. A run scans only the (blob, rule version) pairs missing from the ledger, so new history
scans only new blobs and editing a rule reruns only that rule. The ledger stores offsets, never secret values.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrow_udf,
    broadcast,
    col,
    collect_set,
    expr,
    inline,
    lit,
    octet_length,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from wattshed.llm.arrays import chunk_texts, rebatch_by_text_size
from wattshed.llm.inputs import sanitize_text, quoted
from wattshed.llm.ranges import merge_ranges, replace_ranges
from wattshed.llm.skew import is_hot_key, look_up, row_hash
from wattshed.llm.staging import stage, stage_with_metrics
from wattshed.session import small_frame
from wattshed.sources.tables import Table

MASK = "[SECRET]"

# Up to this many pending blobs are selected with a broadcast semi-join, to avoid shuffling the other texts.
MAX_BROADCAST_BLOBS = 100_000

_LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version string, start int, end int>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule_version": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: reports `group` of each leftmost non-overlapping match if at least `min_length` characters long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        match_spans = (
            match.span(self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
        )
        return [
            (start, end) for start, end in match_spans if end - start >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Matches the body of a PEM or PGP private key up to its END line. If that line is missing, matches the
# header lines, base64 and line breaks (escaped or literal) that follow the BEGIN line.
_KEY_BODY = r"(?:[^-]++|-(?!----))*+(?=-----END )|(?:\s|\\++[nr/]|[\w-]++: [^\n\\]*+|[A-Za-z0-9+/=]++)*+"

# The published formats of widely used credentials.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        rf"-----BEGIN [A-Z0-9 ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----\s*+({_KEY_BODY})",
        1,
        32,
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("gitlab", r"glpat-[\w-]{20,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"sk_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", 1, 4),
)


def find_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add or replace the `secrets` column with the `kind`, `start` and `end` of each finding in `text`.

    Offsets are end-exclusive code points. Findings are sorted by start, then by the order of `rules`. All other
    columns, such as path and commit, pass through, including nulls and duplicate rows. Null text is treated as
    empty and has no findings, and long texts are scanned in full. The ledger at `ledger_path` is read and appended
    to. Without a path, the ledger starts empty and is discarded when the application exits.
    """
    blob_ids = stage(_distinct_blob_ids(versions))
    ledger = _extend_ledger(versions, blob_ids, ledger_path, rules)
    active_rule_versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")
    sorted_findings = sort_array(collect_set(struct("start", "place", "end")))
    labeled_findings = transform(
        sorted_findings,
        lambda x: struct(
            kinds[x.place].alias("kind"), x.start.alias("start"), x.end.alias("end")
        ),
    )
    secrets_by_blob = (
        ledger.select("blob_id", inline("findings"))
        .withColumn(
            "place", array_position(active_rule_versions, col("rule_version")) - 1
        )
        .filter("place >= 0")
        .groupBy("blob_id")
        .agg(labeled_findings.alias("secrets"))
        .join(blob_ids.filter(is_hot_key()), "blob_id", "full")
    )
    # Positional aliases avoid name collisions with the caller's columns while still allowing column pruning.
    columns = versions.drop("secrets").columns
    aliased_df = versions.select(
        _blob_id(),
        *(col(quoted(name)).alias(f"c{i}") for i, name in enumerate(columns)),
    )
    return look_up(aliased_df, secrets_by_blob, "blob_id", row_hash(aliased_df)).select(
        *(col(f"c{i}").alias(name) for i, name in enumerate(columns)),
        expr("coalesce(secrets, array()) AS secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
) -> DataFrame:
    """Replace each finding in `text` with `mask`. Overlapping findings share one mask, and nulls are preserved."""

    @arrow_udf("string")
    def mask_texts(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _mask_secrets(texts[chunk], secrets[chunk], mask)
                for chunk in chunk_texts(texts)
            ]
        )

    other_columns = struct(
        *(quoted(name) for name in docs.columns if name != "text"), lit(0).alias("text")
    )
    scanned = find_secrets(
        docs.select("text", other_columns.alias("others")), ledger_path, rules
    )
    # Only send texts that contain secrets to the Python worker.
    has_secrets = size("secrets") > 0
    text = when(
        has_secrets,
        mask_texts(when(has_secrets, sanitize_text()).otherwise(""), "secrets"),
    ).otherwise(scanned.text)
    return scanned.select(
        *(
            (text if name == "text" else scanned.others[name]).alias(name)
            for name in docs.columns
        )
    )


def update_ledger(
    versions: DataFrame, ledger_path: str | None, rules: Sequence[SecretRule]
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return the full ledger.

    Each run appends its entries in a single atomic write, so a failed run is safe to retry.
    """
    return _extend_ledger(versions, _distinct_blob_ids(versions), ledger_path, rules)


def _distinct_blob_ids(versions: DataFrame) -> DataFrame:
    """Return each distinct `blob_id`, with the total size of its versions in kilobytes as `load`."""
    return versions.groupBy(_blob_id()).agg(
        F.sum(1 + shiftright(octet_length(sanitize_text()), 10)).alias("load")
    )


def _extend_ledger(
    versions: DataFrame,
    blob_ids: DataFrame,
    ledger_path: str | None,
    rules: Sequence[SecretRule],
) -> DataFrame:
    spark = versions.sparkSession
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    table = Table(spark, ledger_path) if ledger_path else None
    ledger = table.read(schema) if table else small_frame(spark, [], schema)

    blobs = versions.select(_blob_id(), sanitize_text().alias("text"))
    scanned = ledger.groupBy("blob_id").agg(
        expr("flatten(collect_list(rule_versions)) AS seen")
    )
    missing_rule_versions = array_except(
        lit([rule.version for rule in rules]), expr("coalesce(seen, array())")
    )
    pending = blob_ids.join(scanned, "blob_id", "left").select(
        "blob_id", missing_rule_versions.alias("rule_versions")
    )
    pending, metrics = stage_with_metrics(
        pending.filter("size(rule_versions) > 0"), blobs="count(*)"
    )
    if not metrics["blobs"]:
        return ledger

    if metrics["blobs"] <= MAX_BROADCAST_BLOBS:
        blobs = blobs.join(broadcast(pending.select("blob_id")), "blob_id", "left_semi")
    # Deduplicate so that each task shuffles one text per blob, however many paths share it.
    blobs_to_scan = blobs.dropDuplicates(["blob_id"]).join(pending, "blob_id")
    entries = blobs_to_scan.mapInArrow(
        lambda batches: _scan_batches(batches, rules), schema
    )
    if table is None:
        return stage(entries)
    table.append(entries)
    return table.read(schema)


def _blob_id() -> Column:
    return unhex(sha2(sanitize_text(), 256)).alias("blob_id")


def _scan_batches(
    batches: Iterable[pa.RecordBatch], rules: Sequence[SecretRule]
) -> Iterator[pa.RecordBatch]:
    rules_by_version = {rule.version: rule for rule in rules}
    for batch in rebatch_by_text_size(batches):
        findings = [
            [
                (version, *span)
                for version in rule_versions
                for span in rules_by_version[version].spans(text)
            ]
            for text, rule_versions in zip(
                batch["text"].to_pylist(), batch["rule_versions"].to_pylist()
            )
        ]
        yield batch.select(["blob_id", "rule_versions"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _mask_secrets(texts: pa.Array, secrets: pa.Array, mask: str) -> pa.Array:
    ranges_per_text = (
        merge_ranges((finding["start"], finding["end"]) for finding in row)
        for row in secrets.to_pylist()
    )
    return pa.array(
        [
            replace_ranges(text, ranges, mask)
            for text, ranges in zip(texts.to_pylist(), ranges_per_text)
        ],
        pa.string(),
    )
