"""From raw documents to training batches: filter, deduplicate, redact and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous stage. Results are written to Parquet and read back
to truncate lineage, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedweir.distributed.scratch import new_scratch_path, scratch_scope
from feedweir.filesystem import FileSystem
from feedweir.llm.corpus import load_vocabulary, read_table
from feedweir.llm.exact_dedup import drop_exact_duplicates
from feedweir.llm.near_dedup import drop_near_duplicates
from feedweir.llm.packing import pack_documents
from feedweir.llm.quality import drop_low_quality, fit_quality_classifier
from feedweir.llm.reports import HOLDOUT_CONDITION
from feedweir.llm.secret_scan import redact_secrets
from feedweir.session import build_session, configure


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Null text is treated as empty. If there are no labels, all documents are kept.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return drop_low_quality(
        docs,
        fit_quality_classifier(read_table(spark, sf_dir, "documents"), train_labels),
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null is treated as empty."""
    configure(spark)
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group. Blank texts form one group."""
    configure(spark)
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows with no secrets or null text are unchanged."""
    configure(spark)
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training batches. Null or empty text yields a row with no batch."""
    configure(spark)
    return pack_documents(docs, load_vocabulary())


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("simhash_near_dedup", deduplicate_nearly),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes a table named after it under ``output``, and an interrupted run resumes after
    the last completed stage. If ``output`` is omitted, the tables last only for the session.
    """
    output = output or new_scratch_path(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table_path = f"{output}/{name}"
        if not FileSystem(spark, table_path).exists(table_path):
            with scratch_scope():
                _write_atomically(stage(spark, docs, sf_dir), table_path)
        docs = spark.read.parquet(table_path)
    return docs


def _write_atomically(rows: DataFrame, table: str) -> None:
    """Write ``rows`` to a temporary path, then rename it so ``table`` exists only when complete."""
    temp_path = f"{table}.draft-{uuid.uuid4().hex}"
    rows.write.parquet(temp_path)
    FileSystem(rows.sparkSession, table).rename(temp_path, table)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs, arguments.output).show()
