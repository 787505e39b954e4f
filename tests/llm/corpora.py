"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "row size copies rate target number name kept digest text_key keep_id score rejected prediction signed "
    "component_id n_shingles n_words anchor seeds matches encoded piece_ids host path listed _block _lane a.b"
).split()


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return spark.createDataFrame(list(rows), schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row[0]: row for row in df.collect()}


def random_words(seed: int, count: int, vocab_size: int = 1_000_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(
    seed: int, count: int, syllables: str = "ta ne ri so lu ka mi po"
) -> str:
    """Generate `count` words in a synthetic language built from `syllables`."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    )
