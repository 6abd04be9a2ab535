"""Parse and validate raw county CSV lines, quarantining invalid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epitally.functions.expressions import named_columns
from epitally.functions.text import is_date, matches
from epitally.sources.csv_records import QUOTED_FIELD, unquote_field
from epitally.sources.stored_tables import AppendOnlyTable
from epitally.sources.tables import COUNTY_SCHEMA

PARSE_ERROR_TYPES = ("bad_shape", "bad_date", "bad_number")

_FIELD_TYPES = dict(field.split() for field in COUNTY_SCHEMA.split(", "))

# A field is either fully quoted or contains no commas or quotes.
_FIELD = f'(?:{QUOTED_FIELD}|[^,"]*+)'


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding the six typed county columns and a ``problem`` column.

    ``problem`` is the first error found: ``bad_shape`` (not exactly six well-formed fields),
    ``bad_date`` (not a valid ``yyyy-mm-dd`` date) or ``bad_number`` (not an optional minus and up
    to 18 digits). All parsed values of an invalid line are null. Empty fields are valid and null.
    """
    num_fields = len(_FIELD_TYPES)
    is_well_formed = matches("line_text", f"{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}")
    fields_expr = f"""CASE
        WHEN NOT contains(line_text, '"') THEN split(line_text, ',', {num_fields + 1})
        WHEN {is_well_formed} THEN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)
        ELSE array() END"""
    text_exprs = {
        name: unquote_field(f"get(fields, {index})")
        for index, name in enumerate(_FIELD_TYPES)
    }
    has_invalid_number = " OR ".join(
        f"NOT {matches(name, '-?[0-9]{1,18}')}"
        for name, sql_type in _FIELD_TYPES.items()
        if sql_type == "BIGINT"
    )
    problem_expr = f"""CASE
        WHEN size(fields) != {num_fields} THEN 'bad_shape'
        WHEN date IS NOT NULL AND NOT {is_date("date")} THEN 'bad_date'
        WHEN {has_invalid_number} THEN 'bad_number' END"""
    cast_exprs = {
        name: f"if(problem IS NULL, try_cast({name} AS {sql_type}), NULL)"
        for name, sql_type in _FIELD_TYPES.items()
    }
    return (
        lines_df.select("*", *named_columns(fields=fields_expr))
        .select("*", *named_columns(**text_exprs))
        .select("*", *named_columns(problem=problem_expr))
        .select(*lines_df.columns, *named_columns(**cast_exprs), "problem")
    )


class CountyIngestStore:
    """Ingest tables in one directory: typed valid ``rows`` and a ``quarantine`` of raw lines."""

    def __init__(self, spark: SparkSession, folder: str):
        lineage_schema = "file_name STRING, line_no BIGINT"
        self.rows = AppendOnlyTable(
            spark, f"{folder}/rows", f"{lineage_schema}, {COUNTY_SCHEMA}"
        )
        self.quarantine = AppendOnlyTable(
            spark,
            f"{folder}/quarantine",
            f"{lineage_schema}, line_text STRING, problem STRING",
        )

    def store(self, parsed_df: DataFrame, tag: str, source: str | None = None) -> None:
        """Append the output of ``parse_lines``, excluding header lines. Idempotent per tag."""
        data_df = parsed_df.filter("line_no != 1")
        valid_df = data_df.filter("problem IS NULL")
        invalid_df = data_df.filter("problem IS NOT NULL").select(
            "file_name", "line_no", "line_text", "problem"
        )
        self.rows.append(
            valid_df.select("file_name", "line_no", *_FIELD_TYPES), tag, source
        )
        self.quarantine.append(invalid_df, tag, source)

    def outcomes(self) -> DataFrame:
        """Return one row per stored line, with its parsed values or its parse error."""
        rejected_df = self.quarantine.read().drop("line_text")
        return self.rows.read().unionByName(rejected_df, allowMissingColumns=True)
