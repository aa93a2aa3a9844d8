"""Synthetic text and DataFrame helpers for the text operator tests."""

import random

from pyspark.sql.functions import lit

from tests.support import get_executed_plan

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(seed, num_words=60):
    """Generate random words, giving a distinct, reproducible text for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubdklmnrstéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)


def with_clashing_columns(df, *names):
    """Add columns whose names collide with an operator's output or temporary columns, plus one that needs quoting."""
    return df.withColumns({name: lit("theirs") for name in (*names, "odd.name `x`")})


def assert_no_python_in_plan(df):
    assert not any(
        keyword in get_executed_plan(df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
