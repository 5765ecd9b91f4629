"""Score document quality with a byte-level network trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from feedweir.distributed.joins import join_lookup
from feedweir.distributed.scratch import materialize
from feedweir.frames import alias_aggregates, project
from feedweir.llm.byte_network import ByteNetwork, train
from feedweir.llm.rows import TEXT_SQL
from feedweir.llm.texts import TextArray, map_texts

QUALITY_THRESHOLD = 0.5


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_example_bytes: int = 32_768,
) -> ByteNetwork:
    """Train a classifier on the ``docs`` that have a ``quality`` of 0 or 1 in ``labels``.

    Up to ``max_examples`` documents are sampled by id hash, then those longer than
    ``max_example_bytes`` are dropped. The defaults limit the sample to 125 MiB. The text bytes are
    the only features.

    Null ids and labels are ignored. Multiple labels for a document are resolved by majority vote,
    with ties going to 1. Unless both classes are present, all texts get the same score.
    """
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    majority_labels = labels_by_doc.agg(
        *alias_aggregates(label="int(avg(quality) >= 0.5)")
    )
    matched_labels = join_lookup(
        majority_labels, docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = materialize(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    texts = project(docs, "doc_id", text=TEXT_SQL).filter(
        f"octet_length(text) <= {max_example_bytes}"
    )
    examples = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*alias_aggregates(text="min(text)"))
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        TextArray.of(examples["text"].combine_chunks()), np.asarray(examples["label"])
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, text: str = "text", output: str = "score"
) -> DataFrame:
    """Add an ``output`` column with the probability (0 to 1) that the full ``text`` has label 1.

    Null texts are scored as empty strings, and identical texts get identical scores. No shuffle is
    required, and an existing ``output`` column is replaced.
    """
    return docs.withColumn(output, _score(network, text))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving all columns."""
    return docs.filter(_score(network, "text") >= threshold)


def _score(network: ByteNetwork, text: str) -> Column:
    return map_texts(
        text, lambda texts: pa.array(network.probabilities(texts)), "double"
    )
