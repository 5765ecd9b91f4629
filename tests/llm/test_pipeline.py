"""Tests that each stage's output feeds the next. The injected documents and secret are synthetic."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import to_multiset, load_sample_rows
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def write_inputs(input_dir, records, labels: pa.Table) -> str:
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, records), input_dir / "documents.parquet"
    )
    pq.write_table(labels, input_dir / "labels.parquet")
    return str(input_dir)


def test_injected_documents_are_dropped_at_expected_stages(
    spark, data_dir, tmp_path, tokenizer, monkeypatch
):
    labels = pq.read_table(f"{data_dir}/sf0.001/labels.parquet")
    sample_rows = load_sample_rows(data_dir)
    high_quality_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    clean_texts = sorted(
        {text for doc_id, text in sample_rows if doc_id in high_quality_ids}, key=len
    )
    long_text = " ".join(clean_texts[-8:])
    other_text = " ".join(clean_texts[-16:-8])
    injected_rows = [
        (1_001, other_text.replace(" ", "$$$ ")),
        (1_002, long_text),
        (1_003, long_text),
        (1_003, long_text),
        (1_004, long_text + " more"),
        (1_005, f'{other_text} api_key = "NotARealKey123"'),
        (None, long_text),
        (None, None),
    ]
    input_dir = write_inputs(tmp_path / "in", sample_rows + injected_rows, labels)
    output_dir = tmp_path / "out"
    plan = corpus_pipeline.run(spark, input_dir, str(output_dir)).toPandas()

    *tables, _ = (pq.read_table(output_dir / name) for name in STAGE_NAMES)
    assert all(
        table.column_names == make_arrow_table(DOCUMENTS_SCHEMA, []).column_names
        for table in tables
    )
    ids_by_stage = [sorted(table["doc_id"].drop_null().to_pylist()) for table in tables]
    assert [[doc_id for doc_id in ids if doc_id > 1_000] for ids in ids_by_stage] == [
        [1_002, 1_003, 1_003, 1_004, 1_005],
        [1_003, 1_004, 1_005],
        [1_003, 1_005],
        [1_003, 1_005],
    ]
    assert len(high_quality_ids - set(ids_by_stage[0])) <= 1
    final_docs = {row["doc_id"]: row for row in tables[-1].to_pylist()}
    assert final_docs[1_005]["text"].endswith('api_key = "[REDACTED]"')
    assert final_docs[1_005]["n_chars"] == len(final_docs[1_005]["text"])
    encodings = (tokenizer.encode(row["text"] or "") for row in final_docs.values())
    assert plan.n_tokens.sum() == sum(map(len, encodings))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, pytest.fail) for name in STAGE_NAMES]
    )
    assert corpus_pipeline.run(spark, input_dir, str(output_dir)).count() == len(plan)


@pytest.mark.parametrize(
    "records", [[], [(None, None), (1, ""), (1, "")]], ids=["empty", "blank"]
)
def test_pipeline_handles_input_without_text_or_labels(spark, tmp_path, records):
    input_dir = write_inputs(
        tmp_path / "in", records, make_arrow_table("doc_id BIGINT, quality INT", [])
    )
    result = corpus_pipeline.run(spark, input_dir)
    assert to_multiset(result, "doc_id", "n_tokens", "batch_id") == to_multiset(
        [(1, 0, None)] if records else []
    )
