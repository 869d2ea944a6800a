"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import hashlib
import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Names that the operators use for internal columns, plus two that require escaping.
CONFLICTING_COLUMNS = "carried place tag lot count item block bytes lines edges key key_salt epochs cut part a.b `c`".split()


def random_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\x0b\x0c\r", None),
    (4, random_text(90, 1), "a"),
    (4, random_text(90, 1), "a"),
    (4, random_text(80, 2), "b"),
    (None, random_text(90, 1), None),
    (None, None, None),
    (-5, "One", "B"),
    (6, "\u00a0É\u2003\x00\x1c😀 İ.\x00 <|endoftext|>", ""),
    (2**63 - 1, random_text(40_000, 3), "é"),
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the `CONFLICTING_COLUMNS`, each holding its own name, plus a map column, which Spark cannot hash or compare."""
    extra_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("settings")
    )


def assert_conflicting_columns_preserved(result_df: DataFrame) -> None:
    rows = result_df.toArrow().select(CONFLICTING_COLUMNS).to_pylist()
    assert rows and all(
        row == dict(zip(CONFLICTING_COLUMNS, CONFLICTING_COLUMNS)) for row in rows
    )
