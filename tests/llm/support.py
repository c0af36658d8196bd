"""Helpers for building small test corpora. All texts, pages and URLs in this folder are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_fact",
    "_value",
    "_VALUE_",
    "place",
    "doc",
    "row",
    "lines",
    "_lines",
    "_kept",
    "a.b",
)
CONFLICTING_COLUMNS += (
    "_cell",
    "_draw",
    "_start",
    "_run",
    "content",
    "node",
    "set",
    "label",
    "vector",
    "block",
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names may collide with temporary ones, and fill ``output_columns`` with stale values."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(result: pa.Table) -> None:
    assert len(set(result.column_names)) == result.num_columns
    for name in CONFLICTING_COLUMNS:
        assert set(result[name].to_pylist()) == {f"own {name}"}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in words(text)]
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def prose(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words that are almost all distinct."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 11)))
        for _ in range(num_words)
    ]


def apply_random_edits(
    rng: random.Random,
    original: Sequence[str],
    num_edits: int,
    vocabulary: Sequence[str] = (),
) -> list[str]:
    """Apply ``num_edits`` insertions, deletions or substitutions. New items come from ``vocabulary`` or are generated."""
    items = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(items) + 1)
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        items[index : index + num_deleted] = (
            rng.choices(vocabulary, k=num_inserted)
            if vocabulary
            else prose(rng, num_inserted)
        )
    return items
