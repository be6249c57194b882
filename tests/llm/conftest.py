"""Fixtures that build small document and embedding DataFrames from Python values."""

import pytest
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "component_id",
        "kept",
        "n_shingles",
        "bucket",
        "version",
        "start",
        "length",
        "offset",
        "sequence_id",
        "ids",
    ),
    *(
        "blob_id",
        "secrets",
        "others",
        "grade",
        "expected_grade",
        "words",
        "rule",
        "score",
        "cell",
        "probability",
    ),
    *(
        "tokens",
        "held_out",
        "block",
        "copies",
        "place",
        "rank",
        "query_id",
        "original",
        "doc",
        "c0",
        "a.b",
        "a`b",
    ),
)


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts (ids start at 0) or (id, text) pairs."""

    def build(texts):
        records = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return frame(records, "doc_id long, text string")

    return build


@pytest.fixture(scope="session")
def vectors(frame):
    """Return a factory that builds an embeddings DataFrame from lists (ids start at 0) or (id, list) pairs."""

    def build(embeddings, element="double"):
        records = [
            item if isinstance(item, tuple) else (vec_id, item)
            for vec_id, item in enumerate(embeddings)
        ]
        return frame(records, f"vec_id long, embedding array<{element}>")

    return build


@pytest.fixture(scope="session")
def cluttered():
    """Return a function that adds string columns whose names collide with the operators' internal columns."""
    return lambda df: df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled, to expose data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session
