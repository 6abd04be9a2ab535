"""Schema and audit reporting for the sensitive text spans that the scanners detect.

Span offsets are in code points and end-exclusive. A span is ``plain`` if a fixed pattern matched
the original text, as opposed to being detected by a model or in normalised text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, sha2, size, transform

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, plain: BOOLEAN>>"


def build_span_report(detections: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Build an audit report from ``doc_id`` and ``spans`` without exposing the matched text.

    Returns ``n_<kind>`` (plain span count per kind), ``base_sha256`` (hash of the serialised plain
    spans) and ``spans`` (all spans, serialised). Spans are serialised as comma-separated
    ``kind:start:end`` entries.
    """

    def serialise_spans(column: str) -> Column:
        entries = transform(
            column, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    def count_plain_spans(kind: str) -> Column:
        return size(F.filter("plain", lambda span: span.kind == kind)).cast("long")

    return detections.withColumn(
        "plain", F.filter("spans", lambda span: span.plain)
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in kinds),
        sha2(serialise_spans("plain"), 256).alias("base_sha256"),
        serialise_spans("spans").alias("spans"),
    )
