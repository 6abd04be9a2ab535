"""Parse CSV records in parallel, using the same grammar regardless of file size.

A record ends at LF or CRLF outside quotes, and empty lines between records are skipped. A field is
either fully quoted, with inner quotes doubled, or contains no commas, quotes or line breaks. A line
that cannot continue an open field starts a new record, so a stray or unclosed quote invalidates
only the record that contains it.

Spark's reader uses a single task per multiline CSV file. However, a line's final quote state
depends only on its text and its initial quote state, so these state transitions can be composed:
with a window within each file block, and then across blocks using one summary row per block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.functions.text import matches
from epitally.sources.storage import materialize

# Matches a quoted field up to its closing quote, with inner quotes doubled. Possessive quantifiers
# keep matching linear and avoid stack overflows on long lines.
_UNCLOSED_QUOTED_FIELD = '"[^"]*+(?:""[^"]*+)*+'
QUOTED_FIELD = f'{_UNCLOSED_QUOTED_FIELD}"'
_FIELD = rf'(?:{QUOTED_FIELD}|[^,"\r]*+)'

_BLOCK_WINDOW = "OVER (PARTITION BY file, block ORDER BY line)"
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY block)"


class CsvFileMetadata(NamedTuple):
    """A file's header, its ``line`` ID, and whether all records parse to the same field count."""

    name: str
    header_line: int
    header: list[str] | None
    is_regular: bool
    has_open_lines: bool


def read_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[CsvFileMetadata]]:
    """Parse a file or directory; return checkpointed records and metadata per non-blank file.

    Each record has its ``file``, a unique ``line`` ID and its ``fields`` (null if malformed).
    The raw ``text`` is also kept unless it can be reconstructed from the fields.
    """
    position_cols = named_columns(
        file="_metadata.file_path",
        block="_metadata.file_block_start",
        line="monotonically_increasing_id()",
    )
    lines_df = spark.read.text(path, lineSep="\n").select(*position_cols, "value")
    records_df = _parse_records(lines_df)
    files = _collect_file_metadata(records_df)
    if any(file.has_open_lines for file in files):
        records_df = _parse_records(_merge_multiline_records(lines_df))
        files = _collect_file_metadata(records_df)
    return records_df, files


def unquote_field(field: str) -> str:
    """Return SQL that unquotes a well-formed field and converts empty strings to null."""
    unquoted_expr = (
        f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    )
    return f"""nullif(if(startswith({field}, '"'), {unquoted_expr}, {field}), '')"""


def _parse_records(lines_df: DataFrame) -> DataFrame:
    text_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    is_plain = r"""NOT (contains(text, '"') OR contains(text, '\r'))"""
    fields_expr = f"""CASE
        WHEN {is_plain} THEN split(text, ',')
        WHEN {matches("text", f"{_FIELD}(?:,{_FIELD})*+")} THEN transform(
            regexp_extract_all(text || ',', r'({_FIELD}),', 1), field -> {unquote_field("field")}) END"""
    return materialize(
        lines_df.filter(r"value NOT IN ('', '\r')")
        .select("file", "block", "line", *named_columns(text=text_expr))
        .select(
            "file",
            "block",
            "line",
            *named_columns(fields=fields_expr, text=f"if({is_plain}, NULL, text)"),
        )
    )


def _collect_file_metadata(records_df: DataFrame) -> list[CsvFileMetadata]:
    """Collect one entry per file to the driver, comparable in size to Spark's own file listing.

    Including ``collect_set`` makes Spark use hash aggregation. With only ``min_by`` on a struct,
    it would sort all records by file path.
    """
    field_count_expr = "if(fields IS NULL, -1, size(fields))"
    metadata_df = records_df.groupBy("file").agg(
        *named_columns(
            first="min_by(struct(line, fields), struct(block, line))",
            is_regular=f"size(collect_set({field_count_expr})) = 1 AND min({field_count_expr}) > 0",
            has_open_lines=f"bool_or(fields IS NULL AND {_has_unclosed_quote('text')})",
        )
    )
    metadata_rows = metadata_df.select(
        "file", "first.*", "is_regular", "has_open_lines"
    ).collect()
    return sorted(CsvFileMetadata(*row) for row in metadata_rows)


def _has_unclosed_quote(line: str) -> str:
    return matches(line, f"(?:{_FIELD},)*+{_UNCLOSED_QUOTED_FIELD}")


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    Lines following a quote that is never closed remain separate records.
    """
    with_ids_df = materialize(_assign_record_ids(lines_df))
    fragments_df = with_ids_df.filter("continues OR ends_open")
    completeness_df = (
        fragments_df.groupBy("record", "block")
        .agg(*named_columns(closed="bool_or(NOT ends_open)"))
        .select(
            "record",
            "block",
            *named_columns(whole="bool_or(closed) OVER (PARTITION BY record)"),
        )
    )
    sorted_lines_expr = "transform(sort_array(collect_list(struct(block, line, value))), each -> each.value)"
    merged_df = (
        fragments_df.join(completeness_df, ["record", "block"])
        .groupBy("file", *named_columns(first_line="if(whole, record, line)"))
        .agg(
            *named_columns(
                block="min(block)", value=rf"array_join({sorted_lines_expr}, '\n')"
            )
        )
        .withColumnRenamed("first_line", "line")
    )
    return (
        with_ids_df.filter("NOT (continues OR ends_open)")
        .select(lines_df.columns)
        .unionByName(merged_df)
    )


def _assign_record_ids(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``record`` ID, equal to the ID of that record's first line."""
    quote_prefixed_line = """('"' || value)"""
    is_valid_continuation = matches(
        quote_prefixed_line, rf"(?:{_FIELD},)*+(?:{_FIELD}\r?|{_UNCLOSED_QUOTED_FIELD})"
    )
    transitions_df = lines_df.select(
        "*",
        *named_columns(
            can_continue=is_valid_continuation, from_closed=_has_unclosed_quote("value")
        ),
    )
    from_open_cols = named_columns(
        from_open=f"if(can_continue, {_has_unclosed_quote(quote_prefixed_line)}, from_closed)"
    )
    lines_df = _accumulate_quote_states(
        transitions_df.select("*", *from_open_cols), _BLOCK_WINDOW
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        *named_columns(
            from_closed="max_by(from_closed, line)",
            from_open="max_by(from_open, line)",
            start_if_closed="max(if(before_if_closed AND can_continue, NULL, line))",
            start_if_open="max(if(before_if_open AND can_continue, NULL, line))",
        )
    )
    last_start_expr = f"last(if(before_if_closed, start_if_open, start_if_closed), true) {_FILE_WINDOW}"
    initial_state_cols = named_columns(
        opened="before_if_closed", carried=f"lag(last_start) {_FILE_WINDOW}"
    )
    blocks_df = _accumulate_quote_states(blocks_df, _FILE_WINDOW).select(
        "*", *named_columns(last_start=last_start_expr)
    )
    line_state_cols = named_columns(
        continues="can_continue AND if(opened, before_if_open, before_if_closed)",
        ends_open="if(opened, from_open, from_closed)",
    )
    return (
        lines_df.join(
            blocks_df.select("file", "block", *initial_state_cols), ["file", "block"]
        )
        .select("file", "block", "line", "value", "carried", *line_state_cols)
        .select(
            "*",
            *named_columns(
                record=f"coalesce(max(if(continues, NULL, line)) {_BLOCK_WINDOW}, carried)"
            ),
        )
    )


def _accumulate_quote_states(transitions_df: DataFrame, window: str) -> DataFrame:
    """Cumulatively compose the ``from_closed`` and ``from_open`` transitions over ``window``.

    These columns indicate whether a quote is open after the row, for each initial state. A
    transition preserves, toggles or resets the state, so the result is the last reset value with
    all later toggles applied. ``before_if_closed`` and ``before_if_open`` hold the corresponding
    states before the row.
    """
    toggle_parity_expr = f"count_if(from_closed AND NOT from_open) {window} % 2 = 1"
    last_reset_expr = f"last(if(from_closed = from_open, from_closed != swapped, NULL), true) {window}"
    end_state_cols = named_columns(
        from_closed="coalesce(fixed, false) != swapped",
        from_open="coalesce(fixed, true) != swapped",
    )
    start_state_cols = named_columns(
        before_if_closed=f"lag(from_closed, 1, false) {window}",
        before_if_open=f"lag(from_open, 1, true) {window}",
    )
    return (
        transitions_df.select("*", *named_columns(swapped=toggle_parity_expr))
        .select("*", *named_columns(fixed=last_reset_expr))
        .drop("from_closed", "from_open")
        .select("*", *end_state_cols)
        .select("*", *start_state_cols)
    )
