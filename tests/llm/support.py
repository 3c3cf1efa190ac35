"""Helpers that build small DataFrames for the training-data tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing".split(),
    "de": "sch ein ung ver ü keit ge ch ie ö ß zu".split(),
    "fr": "eau é ou que ment oi è ç aux elle tre ai".split(),
}
# Names that the operators use for intermediate and output columns.
_CONFLICTING_COLUMN_NAMES = """shard bucket columns row key draw size copies label root kept spans language score place digest payload
original status prompt first second rank distance count component_id n_bytes odd.name""".split()


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, word_count: int, lang: str = "en") -> str:
    return " ".join(words(rng, word_count, lang))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns that collide with operator column names."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in _CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
