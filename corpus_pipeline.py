"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns, whatever their names. Every stage processes texts without truncation, treats null text as empty, passes through
nulls in other columns, and returns an empty DataFrame for empty input. Ties are broken by the smaller id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, struct

from wattshed.llm.mixing import mix_documents, with_tokens_and_topic
from wattshed.llm.near_duplicates import drop_near_duplicates
from wattshed.llm.packing import default_tokenizer_path, pack_documents
from wattshed.llm.quality import grade_documents
from wattshed.llm.queries import train_quality_model_from_labels, read_table
from wattshed.llm.secret_ledger import redact_secrets
from wattshed.llm.staging import stage


def _select_with_original_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns plus the full row as an `original` struct, so operators cannot overwrite its values."""
    return docs.select(*columns, struct("*").alias("original"))


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop null or blank texts and those classified as junk or toxic by a model trained on the labels in `sf_dir`.

    Classification depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    graded_df = grade_documents(
        _select_with_original_row(docs, "text"),
        train_quality_model_from_labels(spark, sf_dir),
    )
    return graded_df.filter("kept").select("original.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by at least 80 percent, keeping the smallest id.

    Blank texts never match and are kept. Rows with a null id are dropped, and only one row is kept per id.
    """
    return drop_near_duplicates(docs)


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Replace each secret with a mask and adjust `n_chars`, if present, by the change in text length.

    All rows are kept, including duplicates. If `ledger_path` is set, texts scanned by an earlier run are not rescanned.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs, ledger_path)
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), ledger_path
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def sample_to_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flatten the token distribution across sources, languages and topics.

    A null source or language is its own category, and rows with the same id share the same random draw.
    """
    profiled_df = with_tokens_and_topic(
        _select_with_original_row(docs, "doc_id", "text", "source", "lang")
    ).drop("text")
    return mix_documents(profiled_df).filter("kept").select("original.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their pieces with token ids and positions in 4096-token sequences.

    An empty text yields one piece containing only the EOS token. Rows with a null id are dropped, and duplicate rows
    are packed separately.
    """
    return pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("quality", keep_clean_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mixing", sample_to_mixture),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
