"""Selects, casts and sanitizes the operators' input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from wattshed.operators.joins import top_n_per_key


def quoted(name: str) -> str:
    """Quote a column name as a Spark identifier, so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with the replacement character."""
    return expr(f"make_valid_utf8(coalesce(CAST({column} AS string), ''))")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and sanitized `text`, dropping rows with a null id."""
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.filter("doc_id IS NOT NULL")


def prepare_vectors(df: DataFrame) -> DataFrame:
    """Return one `embedding` per `vec_id`, with invalid vectors set to null.

    A vector is invalid if it is null, empty or all zeros, or has a null or non-finite component. Rows with a
    null id are dropped, and rows that share an id are deduplicated by keeping the greatest valid vector.
    """
    element_type = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    typed = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    is_valid = "forall(embedding, x -> abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    vectors = typed.filter("vec_id IS NOT NULL").selectExpr(
        "vec_id", f"if({is_valid}, embedding, NULL) AS embedding"
    )
    return top_n_per_key(vectors, ["vec_id"], ["embedding DESC"])
