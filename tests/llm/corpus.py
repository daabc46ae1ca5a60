"""Helpers for building small test corpora. All text, PII and secrets here and in these tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "aa": "ka lo mi ta nu sa ri po ke hu".split(),
    "bb": "str ung ach eit ber sch en tz pf ol".split(),
    "cc": "ра но ви ло ст ка ми до пр ен".split(),
}


def generate_text(n_words: int, seed: object = 0, language: str = "aa") -> str:
    """Generate random words of one to four syllables. About 20% are the language's most frequent word."""
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        (
            syllables[0]
            if rng.random() < 0.2
            else "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        )
        for _ in range(n_words)
    )


def generate_unknown_script_text(n_words: int, seed: object = 0) -> str:
    """Generate text in Greek script, which none of the test languages uses."""
    return generate_text(n_words, seed).translate(
        str.maketrans("kalomitnusrpeh", "καλομιτνυσρπεχ")
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})
