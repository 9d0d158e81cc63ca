"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = tuple[int | None, str | None]

# Column and variable names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """
    id_key text_key word words term position score label ids spans span node bucket held_out decoded original
    found value key rule host path vector id rank json part step length start
""".split()

_SYLLABLES = "ka lo mi ren tas vu or en si da pé mö".split()


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with three partitions and the extra ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def load_sample_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def make_edge_case_documents(text: str) -> list[Document]:
    """Return null and blank texts, a very long text and word, and ``text`` with null, duplicate and conflicting ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, generate_text(Random(0), 30_000)),
        (904, "xy" * 10_000),
        (None, None),
        (None, text),
        *[(905, text)] * 3,
        (905, "another text under the same id"),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
