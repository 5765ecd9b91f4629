"""Jobs that apply one operator to a whole corpus and produce a row-level report.

Each job takes a session and the folder containing the tables. Large outputs are reported as SHA-256
digests, so that two runs can be compared without storing them. Where a report can be expressed in
SQL, the DuckDB reference query used by the tests is defined next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.frames import project
from feedweir.llm.bpe import decode_tokens, encode_texts
from feedweir.llm.corpus import load_vocabulary, read_table
from feedweir.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from feedweir.llm.fingerprints import as_hex
from feedweir.llm.html_text import extract_main_text
from feedweir.llm.near_dedup import find_near_duplicate_groups
from feedweir.llm.packing import pack_documents
from feedweir.llm.quality import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from feedweir.llm.repeats import remove_repeats
from feedweir.llm.secret_scan import BASE_RULES, find_secrets
from feedweir.llm.sharding import assign_shards

# Hold out the labels of a third of the documents to evaluate the quality classifier.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, reporting digests of the token ids and the decoded text."""
    vocabulary = load_vocabulary(tokenizer)
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return project(
        decode_tokens(encoded, vocabulary),
        "doc_id",
        n_tokens="bigint(size(token_ids))",
        ids_sha256="sha2(btrim(to_json(token_ids), '[]'), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def packed_batches(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign each document's tokens to a length bucket and a training batch."""
    return pack_documents(
        read_table(spark, folder, "documents"), load_vocabulary(tokenizer)
    )


def repeated_passages(
    spark: SparkSession, folder: str, min_match: int = 200
) -> DataFrame:
    """Remove all repeated substrings of ``min_match`` bytes and report per-document statistics."""
    return project(
        remove_repeats(read_table(spark, folder, "documents"), min_match),
        "doc_id",
        "n_bytes",
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return project(articles, "page_id", "url", "text", n_chars="bigint(length(text))")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a classifier trained without the holdout labels."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_classifier(
        docs, read_table(spark, folder, "labels").filter(f"NOT ({HOLDOUT_CONDITION})")
    )
    return project(
        score_quality(docs, model),
        "doc_id",
        held_out=HOLDOUT_CONDITION,
        score="score",
        predicted=f"int(score >= {QUALITY_THRESHOLD})",
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(
    spark: SparkSession, folder: str, index: str | None = None
) -> DataFrame:
    """Report the document retained per exact-duplicate group. ``index`` persists digests across runs."""
    docs = read_table(spark, folder, "documents")
    marked = mark_exact_duplicates(docs, DigestIndex(spark, index) if index else None)
    return project(marked, "* EXCEPT (digest)", text_sha256="lower(hex(digest))")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return project(
        groups, "doc_id", fingerprint=as_hex("fingerprint"), component_id="component_id"
    )


def shard_assignment(
    spark: SparkSession, folder: str, shards: int = 24, shard_map: str | None = None
) -> DataFrame:
    """Report each document's shard, balanced by bytes, and its ``slot`` within the shard.

    ``shard_map`` is a folder that persists the map across runs. ``grown_shard`` is null because a
    document's assignment after adding a shard depends on the other documents.
    """
    return project(
        assign_shards(read_table(spark, folder, "documents"), shards, shard_map),
        "doc_id",
        "size",
        "text_crc32",
        law="'bytes'",
        shard="shard",
        slot="position",
        grown_shard="int(NULL)",
        virtual_slot="virtual_slot",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the base rules' findings.

    Base rule spans cover the whole match, so an assignment's span starts at the key name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> str:
        return (
            f"filter(secrets, found -> found.kind IN ({', '.join(map(repr, kinds))}))"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return project(
        find_secrets(read_table(spark, folder, "documents"), with_context=base_kinds),
        "doc_id",
        **{f"n_{kind}": f"bigint(size({filter_by_kind(kind)}))" for kind in base_kinds},
        base_sha256=f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256)",
        spans=format_spans("secrets"),
    )
