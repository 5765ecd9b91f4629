"""Loaders for corpus tables and the associated tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from feedweir.llm.vocabulary import Vocabulary
from feedweir.session import configure

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` table from ``corpus_dir``."""
    return configure(spark).read.parquet(f"{corpus_dir}/{table_name}.parquet")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load the tokenizer file at ``path``, or the default tokenizer in ``$TOKENIZER_DIR``.

    Only the driver needs the file; its lookup tables are serialised with the tasks.
    """
    return Vocabulary.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
