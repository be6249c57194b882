"""Tests for secret detection against a regex baseline, redaction and incremental scans. All credentials are fake."""

import hashlib
import json
import re

import pyarrow.parquet as pq

from tests.support import rows, list_versions
from wattshed.llm import queries
from wattshed.llm.secret_ledger import RULES, SecretRule, find_secrets, redact_secrets
from wattshed.sources.tables import Table

HISTORY_SCHEMA = "path string, revision int, text string"
BASELINE_RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def baseline_report(doc_id: int, text: str | None) -> tuple:
    spans = sorted(
        (
            match.start(group),
            rule_index,
            f"{kind}:{match.start(group)}:{match.end(group)}",
        )
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (sum(span[1] == rule_index for span in spans) for rule_index in range(3))
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_report_matches_baseline_on_sample_data_and_edge_cases(
    spark, corpus, data_dir, tmp_path
):
    texts = pq.read_table(f"{data_dir}/documents.parquet")["text"].to_pylist()
    texts += [
        None,
        "",
        "😀é API_KEY' = \"0123456789abcdef0",
        "token=secret: abcdefghijklm",
        "paſſword=abcdefghijklm",
    ]
    texts += [
        "AKIA" + "A" * 13,
        "AKIAKIA" + "A" * 14,
        "f" * 15 + " " + "f" * 16,
        "x " * 500_000 + "passwd:" + "z" * 12,
    ]
    corpus(texts).write.parquet(str(tmp_path / "documents.parquet"))
    report = rows(queries.secret_report(spark, str(tmp_path)))
    assert [row[:5] for row in report] == [
        baseline_report(*doc) for doc in enumerate(texts)
    ]
    assert report[-7][5] == "assign:15:32,hex:15:32"


def test_each_non_baseline_rule_detects_its_secret_type(corpus):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\n"
        + "X" * 40
        + "\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "gitlab": "glpat-" + "X" * 20,
        "slack": "xoxb-" + "X" * 12,
        "stripe": "sk_test_" + "X" * 16,
        "google": "AIza" + "X" * 35,
        "jwt": ".".join(["eyJ" + "X" * 16] * 3),
        "bearer": "Bearer " + "X" * 20,
        "url_password": "db://user:XXXXXX@example.org",
    }
    assert list(examples) == [rule.kind for rule in RULES[3:]]
    secrets_df = find_secrets(corpus(list(examples.values())))
    assert rows(secrets_df, "doc_id", "secrets.kind") == [
        (n, [kind]) for n, kind in enumerate(examples)
    ]


def test_fully_redacts_private_keys_in_any_format(corpus):
    def make_armoured_key(key_type: str, *headers: str) -> str:
        return "\n".join(
            [
                f"-----BEGIN {key_type}-----",
                *headers,
                *["QUJD+/" * 10] * 3,
                "=QUJD",
                f"-----END {key_type}-----",
            ]
        )

    keys = [
        json.dumps({"key": make_armoured_key("PRIVATE KEY")}).replace("/", "\\/"),
        make_armoured_key(
            "RSA PRIVATE KEY",
            "Proc-Type: 4,ENCRYPTED",
            "DEK-Info: AES-128-CBC,QUJD",
            "",
        ),
        make_armoured_key("PGP PRIVATE KEY BLOCK", "Version: Made up 1.0 (test)", ""),
    ]
    texts = [
        *keys,
        *(key.split("-----END")[0] for key in keys),
        keys[1].replace("\n", '" +\n  "'),
    ]
    redacted_df = redact_secrets(corpus([f"Before. {text}. After." for text in texts]))
    for (text,) in rows(redacted_df, "text"):
        assert "QUJD" not in text and re.fullmatch(
            r"(?s)Before\. .*\[SECRET].*\. After\.", text
        )


def test_rerunning_report_with_same_ledger_skips_scan(spark, data_dir, tmp_path):
    first_report, second_report = (
        rows(queries.secret_report(spark, data_dir, str(tmp_path / "ledger")))
        for _ in range(2)
    )
    assert first_report == second_report and len(list_versions(tmp_path, "ledger")) == 1


def test_scans_only_new_blob_and_rule_version_pairs(spark, frame, tmp_path):
    digits_rule = SecretRule("digits", "[0-9]+")
    vowels_rule = SecretRule("vowels", "a+")
    history = [
        ("a.py", 1, "a 12"),
        ("copy.py", 1, "a 12"),
        ("a.py", 2, "e"),
        ("a.py", 3, "a 12"),
        (None, None, None),
    ]

    def scan(revisions: list[tuple], *rules: SecretRule) -> tuple[dict, int]:
        actual = rows(
            find_secrets(frame(revisions, HISTORY_SCHEMA), str(tmp_path), rules)
        )
        assert [row[:3] for row in actual] == rows(frame(revisions, HISTORY_SCHEMA))
        scan_count = (
            Table(spark, str(tmp_path))
            .read()
            .selectExpr("sum(size(rule_versions))")
            .first()[0]
        )
        return {row[2]: row[3] for row in actual}, scan_count

    initial_findings = {"a 12": [("vowels", 0, 1), ("digits", 2, 4)], "e": [], None: []}
    assert scan(history, digits_rule, vowels_rule) == (initial_findings, 6)
    assert scan(history * 2, digits_rule, vowels_rule) == (initial_findings, 6)
    history.append(("new.py", 4, "7"))
    assert scan(history, digits_rule, vowels_rule) == (
        initial_findings | {"7": [("digits", 0, 1)]},
        8,
    )
    findings, scan_count = scan(history, digits_rule, SecretRule("vowels", "[ae]+"))
    assert (findings["e"], findings["a 12"], scan_count) == (
        [("vowels", 0, 1)],
        initial_findings["a 12"],
        12,
    )
    assert scan(history[:1], digits_rule) == ({"a 12": [("digits", 2, 4)]}, 12)


def test_redaction_merges_overlapping_spans_and_preserves_other_data(corpus, cluttered):
    text_with_secrets = "é token=0123456789abcdef01XY, AKIA" + "Q" * 16 + "."
    docs_df = cluttered(
        corpus([text_with_secrets, "clean", None, "", (None, "f" * 16)])
    )
    redacted_df = redact_secrets(docs_df)
    assert (
        rows(redacted_df.drop("text")) == rows(docs_df.drop("text"))
        and redacted_df.columns == docs_df.columns
    )
    texts = [text for _, text in rows(redacted_df, "doc_id", "text")]
    assert texts == ["[SECRET]", "é token=[SECRET], [SECRET].", "clean", None, ""]
    assert rows(find_secrets(redacted_df), "secrets", "blob_id") == [([], "extra")] * 5


def test_redacting_empty_table_returns_no_rows(corpus):
    assert rows(redact_secrets(corpus([]))) == []
