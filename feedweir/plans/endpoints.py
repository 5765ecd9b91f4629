"""Jobs that fetch from endpoints and audit their responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweir.audits import polling
from feedweir.distributed.scratch import scratch_scope
from feedweir.frames import project
from feedweir.operators import payloads
from feedweir.sources import http
from feedweir.sources.store import OutputStore
from feedweir.sources.tables import Inputs, Tables


def fetch_payloads(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    transport: http.Transport = http.replay,
) -> DataFrame:
    """Send every logged fetch request, publish the ``responses`` and return their metadata.

    The default transport replays the responses recorded in the inputs. Pass
    :func:`feedweir.sources.http.http_get` as the transport to make real HTTP requests.
    """
    tables = Tables(spark, inputs)
    responses = http.fetch_logged_requests(tables.calls("fetch"), transport, tables)
    return project(
        OutputStore(spark, output).save("responses", responses),
        "batch_id",
        "url",
        "headers_sent",
        "http_status",
        "status_text",
        "error_code",
        body_bytes="bigint(octet_length(body))",
        body_sha256="sha2(body, 256)",
    )


def classify_responses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each landed response as usable, a timeout, an upstream error or another failure."""
    return payloads.get_response_statuses(Tables(spark, inputs).responses)


def explode_payloads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explode each usable response payload into one feed row per element."""
    return payloads.explode_payloads(Tables(spark, inputs).responses)


def payload_schema_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each source's observed keys and JSON types to detect data the fixed schema drops."""
    tables = Tables(spark, inputs)
    return polling.detect_schema_drift(tables.batches, tables.responses)


def source_outages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find periods of consecutive fetch failures per source, with their recovery times."""
    tables = Tables(spark, inputs)
    return polling.find_outages(tables.calls("fetch"), tables.responses)


def refetch_queue(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Return URLs whose latest fetch failed and publish them with headers as ``endpoints``."""
    tables = Tables(spark, inputs)
    with scratch_scope():
        queue = polling.build_refetch_queue(tables.calls("fetch"), tables.responses)
        return OutputStore(spark, output).save("endpoints", queue).drop("headers")


def unchanged_payloads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find polls whose response body is identical to the previous one."""
    tables = Tables(spark, inputs)
    return polling.unchanged_payloads(tables.batches, tables.responses)


def payload_deltas(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Publish the records added, removed or changed between polls of each URL as ``changes``."""
    tables = Tables(spark, inputs)
    with scratch_scope():
        changes = polling.payload_deltas(tables.batches, tables.responses)
        return OutputStore(spark, output).save("changes", changes)
