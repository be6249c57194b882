"""Queries that run each operator with production settings over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from wattshed.llm import matched_packing, packing
from wattshed.llm.conversations import repair_conversations, get_repaired_turns
from wattshed.llm.language_model import score_documents
from wattshed.llm.licenses import detect_licenses, load_default_signatures
from wattshed.llm.mixing import mix_documents, with_tokens_and_topic
from wattshed.llm.near_duplicates import near_duplicate_groups
from wattshed.llm.neighbours import nearest_neighbours
from wattshed.llm.odd_sketch import Sketcher
from wattshed.llm.quality import (
    OrdinalModel,
    fit_quality_model,
    grade_documents,
    grades_from_labels,
)
from wattshed.llm.repeated_spans import remove_repeated_spans
from wattshed.llm.secret_ledger import BASE_RULES, find_secrets
from wattshed.llm.similar_vectors import similar_vector_groups
from wattshed.llm.staging import stage
from wattshed.llm.whitening import fit_whitening, whiten

# Phrases whose occurrences the license report counts, even when a more specific detection overlaps them.
BASE_PHRASES = ("mit license", "apache license", "general public license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model_from_labels(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Train the quality model on the labeled documents in `data_dir`."""
    ratings = grades_from_labels(read_table(spark, data_dir, "labels"))
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.85, and flag the one to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), Sketcher(threshold_percent=85)
    )


def documents_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the sentence spans that already occur earlier in the corpus."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, and return each piece with a checksum instead of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.chunk_documents(docs, packing.default_tokenizer_path())
    checksummed_df = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksummed_df, packing.shard_count(docs))


def secret_report(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the three base kinds.

    If `ledger_path` is set, texts scanned by a previous run are not rescanned.
    """

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), ledger_path
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document on a scale of low quality (0), toxic (1) and clean (2), and flag those likely to be clean."""
    graded_df = grade_documents(
        read_table(spark, data_dir, "documents"),
        train_quality_model_from_labels(spark, data_dir),
    )
    return graded_df.select("doc_id", "expected_grade", "tail_probability", "kept")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses, and count and locate the three most common license phrases in it."""
    signatures = load_default_signatures()
    base_rule_ids = [
        i for i, signature in enumerate(signatures) if signature.pattern in BASE_PHRASES
    ]
    detections_df = detect_licenses(
        read_table(spark, data_dir, "documents"), signatures
    )
    return detections_df.withColumn(
        "base",
        F.filter("detections", lambda detection: detection.rule.isin(base_rule_ids)),
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9, count their matches, and flag the one to keep."""
    return similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def balanced_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling probabilities that balance sources, languages and topics, and draw a sample."""
    enriched_df = with_tokens_and_topic(read_table(spark, data_dir, "documents"))
    return mix_documents(
        stage(enriched_df.select("doc_id", "source", "lang", "topic", "n_tokens")),
        with_shares=True,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the corpus."""
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 5 = 1")
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 neighbors by inner product among all other embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"))


def whitened_embeddings(
    spark: SparkSession, data_dir: str, num_components: int = 16
) -> DataFrame:
    """Project each embedding onto the top principal components, scaled to unit variance (PCA whitening)."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, num_components)).select(
        "vec_id", "whitened"
    )


def matched_packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents tightly into 2048-token sequences, and return each piece with a checksum instead of its ids."""
    docs = read_table(spark, data_dir, "documents")
    window = matched_packing.CONTEXT_LENGTH
    pieces = packing.chunk_documents(
        docs, packing.default_tokenizer_path(), window, matched_packing.EOS_TOKEN_ID
    )
    columns = [
        "doc_id",
        f"int(start div {window}) AS piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
    ]
    return matched_packing.assign_pieces_to_sequences(
        pieces.selectExpr(*columns), window
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's turns after the minimum-cost edits that make its roles alternate correctly."""
    return get_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )
