"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

Row = tuple[int | None, str | None]


def prose(seed: int, words: int) -> str:
    """Generate a text of random pseudo-words. Different seeds give unrelated texts."""
    syllables = "ka lo mi ren tu sha ve dor in é ß ñu pra xi go".split()
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, empty and very long texts, duplicates, and conflicting texts per id."""
    return [
        (1, prose(1, 80)),
        (2, None),
        (3, ""),
        (4, " \t\n"),
        (5, prose(5, 90)),
        (5, prose(5, 90)),
        (6, prose(6, 70)),
        (6, prose(66, 70)),
        (None, prose(7, 60)),
        (None, prose(1, 80)),
        (None, None),
        (8, "one"),
        (-9, "Éa 😀 ünï two"),
        (2**62, prose(10, 40_000)),
    ]


def make_corpus(
    spark: SparkSession, records: Iterable[Row], *extra_columns: str
) -> DataFrame:
    """Build a documents DataFrame in three partitions, with each extra column set to its own name."""
    extra_exprs = (f"'{name}' AS `{name}`" for name in extra_columns)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, records)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def load_sample_rows(data_dir: str, scale: str = "sf0.001") -> list[Row]:
    table = pq.read_table(f"{data_dir}/{scale}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def to_multiset(
    result: DataFrame | pa.Table | Iterable[tuple], *columns: str
) -> Counter:
    """Return the rows as a multiset for unordered comparison, with lists and structs as tuples."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    if isinstance(result, pa.Table):
        result = result.select(columns or result.column_names).to_pylist()
    return Counter(map(_to_hashable, result))


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
