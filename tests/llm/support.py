"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import arrow_schema
from tests.support import get_physical_plan

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc version start end size node first runs row place slot window others".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build (doc_id, text) rows with placeholders for `COLLIDING_COLUMNS` and `extra_cols`."""
    docs = table(spark, rows, "doc_id bigint, text string")
    return docs.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *extra_cols)}
    )


def assert_columns_preserved(rows: list[dict]) -> None:
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "MapInArrow")
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_words(
    rng: random.Random, count: int, alphabet: str = "abcdeilmnorstué"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_text(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))
