"""End-to-end tests of the corpus pipeline on sample data with added synthetic and edge-case rows."""

import pytest

import corpus_pipeline
from tests.support import rows
from wattshed.llm import queries
from wattshed.llm.secret_ledger import find_secrets
from wattshed.llm.staging import stage


def ids(docs_df) -> set[int]:
    return {doc_id for (doc_id,) in rows(docs_df, "doc_id")}


@pytest.fixture(scope="module")
def results(spark, frame, cluttered, data_dir):
    """Return the pipeline input and the output of each stage, keyed by stage name."""
    docs_df = queries.read_table(spark, data_dir, "documents")
    labelled_df = docs_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    clean_text = (
        labelled_df.filter("quality = 1 AND toxic = 0 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text
    )
    # A near duplicate, a fake password, synthetic spam, null and empty texts, and a one-megabyte text.
    texts = [
        clean_text + " End.",
        clean_text[:900] + " password=NotARealOne123",
        "BUY!! NOW!! " * 40,
        None,
        "",
    ]
    texts.append(
        " ".join(
            text
            for (text,) in rows(labelled_df.filter("quality = 1 AND toxic = 0"), "text")
            * 8
        )
    )
    synthetic_df = frame(
        [(1000 + n, text, None, None, None) for n, text in enumerate(texts)] * 2,
        docs_df.schema,
    )
    results = {"input": cluttered(docs_df.union(synthetic_df))}
    for name, stage_fn in corpus_pipeline.STAGES:
        results[name] = stage(stage_fn(spark, [*results.values()][-1], data_dir))
    return results


def test_all_stages_except_last_preserve_input_columns(results):
    for stage_df in [*results.values()][1:-1]:
        assert stage_df.dtypes == results["input"].dtypes
        assert rows(stage_df.select("kept", "probability", "original").distinct()) == [
            ("extra",) * 3
        ]


def test_quality_filter_keeps_only_clean_documents(spark, data_dir, results):
    labels_df = queries.read_table(spark, data_dir, "labels")
    retained_ids = ids(results["quality"])
    assert (
        ids(labels_df.filter("quality = 1 AND toxic = 0")) | {1000, 1001, 1005}
        <= retained_ids
    )
    assert not retained_ids & (
        ids(labels_df.filter("quality = 0 OR toxic = 1")) | {1002, 1003, 1004}
    )


def test_deduplication_keeps_one_document_per_group(results):
    deduplicated_df = results["near_duplicates"]
    assert 1000 not in ids(deduplicated_df) and {1001, 1005} <= ids(deduplicated_df)
    assert (
        deduplicated_df.count()
        == deduplicated_df.select("text").distinct().count()
        > 0.8 * results["quality"].count()
    )


def test_masks_secrets_without_dropping_documents(results):
    masked_df = results["secrets"]
    assert ids(masked_df) == ids(results["near_duplicates"])
    assert masked_df.filter("doc_id = 1001").first().text.endswith("password=[SECRET]")
    assert (
        find_secrets(masked_df)
        .filter("size(secrets) > 0 OR n_chars != length(text)")
        .isEmpty()
    )


def test_masking_does_not_require_length_column(spark, data_dir, corpus):
    # The password is a fake test value.
    masked_df = corpus_pipeline.mask_secrets(
        spark, corpus(["password=NotARealOne123"]), data_dir
    )
    assert rows(masked_df) == [(0, "password=[SECRET]")]


def test_sampled_documents_are_packed(results):
    assert ids(results["packing"]) == ids(results["mixing"]) < ids(results["secrets"])


def test_empty_corpus_produces_no_sequences(spark, data_dir, tmp_path):
    for table in ("documents", "labels"):
        queries.read_table(spark, data_dir, table).limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
