"""Helpers for building small test corpora. All texts, including the insults, are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators themselves use, plus two that need quoting.
COLLIDING_COLUMNS = (
    "_details _key_source _key_doc_id _language _found _draw _plan _identity _place _hash _rank "
    "size copies row fingerprint group text_hash words place spans n_hit lang_pred score ids rule a.b `"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENTS_SCHEMA, rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``COLLIDING_COLUMNS``, each with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in COLLIDING_COLUMNS))


def assert_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    assert rows and all(
        row[name] == name
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in overwritten_columns
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra ti vo pe du"
) -> str:
    """Generate random words. Texts from different seeds are unlikely to share a word sequence."""
    rng = Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
