"""CSV files with headers: lossless reading and writing, with column types inferred from the text.

Spark's schema inference also guesses booleans and timestamps, trims values and decides file by
file. Here a column gets the first of four kinds that matches all of its raw values.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from epitally.functions.expressions import named_columns, quoted, string_literal
from epitally.functions.text import is_date, is_float, is_integer
from epitally.sources.csv_records import CsvFileMetadata, read_records
from epitally.session import map_concurrently, create_small_dataframe

KIND_TO_SPARK_TYPE = {
    "date": "date",
    "integer": "bigint",
    "float": "double",
    "text": "string",
}

_KIND_PREDICATES = {"date": is_date, "integer": is_integer, "float": is_float}
_TYPE_PREDICATES = {
    KIND_TO_SPARK_TYPE[kind]: predicate for kind, predicate in _KIND_PREDICATES.items()
}
_PREVIEW_ROWS = 100

# Validation metadata that ``read_validated_csv`` adds to each record.
REJECTION_SCHEMA = "file_name STRING, record STRING, reason STRING"

# RFC 4180: quotes inside a field are doubled, and spaces are part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files with headers, readable by ``read_csv``."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=1_000_000).csv(path)


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], by_name: bool = False
) -> DataFrame:
    """Read and union CSV files or directories, then infer the column types.

    Column names come from the first path. The others are unioned by position unless ``by_name``.
    Duplicates are kept and empty strings become null. A malformed record raises ``ValueError``.
    """
    paths = [paths] if isinstance(paths, str) else paths
    union = DataFrame.unionByName if by_name else DataFrame.union
    raw_df = reduce(
        union, map_concurrently(spark, partial(read_csv_as_text, spark), paths)
    )
    casts = {
        name: f"CAST({quoted(name)} AS {KIND_TO_SPARK_TYPE[kind]})"
        for name, kind in infer_column_kinds(raw_df).items()
    }
    return raw_df.select(*named_columns(**casts))


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as string columns, taking their names from the first header."""
    records, files = read_records(spark, path)
    if not files:
        raise ValueError(f"{path} has no header")
    names, *_ = map(_get_column_names, files)
    data_df = _drop_header_rows(records, files)
    if not all(file.is_regular and len(file.header) == len(names) for file in files):
        require_valid_records(
            data_df.select(
                *_build_rejection_columns(_malformed_record_conditions(len(names)))
            )
        )
    columns = (
        expr(_field_value_expr(index)).alias(name) for index, name in enumerate(names)
    )
    return data_df.select(*columns)


def read_validated_csv(
    spark: SparkSession, path: str, schema: str, required: Sequence[str]
) -> DataFrame:
    """Return all records cast to ``schema``, with the ``REJECTION_SCHEMA`` columns appended.

    Each file's columns are matched by name, ignoring case and order. Extra columns are dropped.
    Missing columns are null, or raise if ``required``. ``reason`` is null for valid records.
    """
    records, files = read_records(spark, path)
    fields = StructType.fromDDL(schema).fields
    dfs = [create_small_dataframe(spark, [], f"{schema}, {REJECTION_SCHEMA}")]
    for names, file_group in itertools.groupby(
        sorted(files, key=_get_column_names), _get_column_names
    ):
        file_group, index_by_name = list(file_group), {
            name.lower(): index for index, name in enumerate(names)
        }
        if missing := [name for name in required if name not in index_by_name]:
            raise ValueError(
                f"missing columns {missing} in {file_group[0].name}; found {names}"
            )
        rejection_conditions = _malformed_record_conditions(len(names))
        casts = {}
        for field in fields:
            raw_expr = (
                _field_value_expr(index_by_name[field.name])
                if field.name in index_by_name
                else "string(NULL)"
            )
            sql_type = field.dataType.simpleString()
            casts[field.name] = f"try_cast({raw_expr} AS {sql_type})"
            if sql_type in _TYPE_PREDICATES:
                type_mismatch = f"{raw_expr} IS NOT NULL AND NOT {_TYPE_PREDICATES[sql_type](raw_expr)}"
                rejection_conditions[f"{field.name} is not a {sql_type}"] = (
                    type_mismatch
                )
        data_df = _drop_header_rows(records, file_group)
        if len(file_group) < len(files):
            data_df = data_df.filter(
                f"file IN ({', '.join(string_literal(file.name) for file in file_group)})"
            )
        dfs.append(
            data_df.select(
                *named_columns(**casts), *_build_rejection_columns(rejection_conditions)
            )
        )
    return reduce(DataFrame.union, dfs)


def require_valid_records(validated_df: DataFrame) -> None:
    """If any record was rejected, raise ``ValueError`` with its file name, reason and text."""
    if rejected := validated_df.filter("reason IS NOT NULL").first():
        raise ValueError(
            f"{rejected.file_name}: {rejected.reason} in {rejected.record[:200]!r}"
        )


def infer_column_kinds(text: DataFrame) -> dict[str, str]:
    """Return the first kind matching all values of each string column, or ``"text"`` if all null.

    A small sample eliminates most kinds, then a full scan tests only each column's first
    remaining candidate. Another scan is needed only if a value fails to match that candidate.
    """
    candidates = list(itertools.product(text.columns, _KIND_PREDICATES))
    candidates = list(_unrefuted(text.limit(_PREVIEW_ROWS), candidates))
    kinds = {}
    while candidates:
        first_candidates = [
            next(group)
            for _, group in itertools.groupby(candidates, lambda pair: pair[0])
        ]
        for (name, kind), non_null_count in _unrefuted(text, first_candidates).items():
            kinds[name] = kind if non_null_count else "text"
        candidates = [
            pair
            for pair in candidates
            if pair not in first_candidates and pair[0] not in kinds
        ]
    return {name: kinds.get(name, "text") for name in text.columns}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``schema``, ignoring the case of the input column names."""
    source_columns = {name.lower(): name for name in df.columns}
    fields = StructType.fromDDL(schema).fields
    if missing := [field.name for field in fields if field.name not in source_columns]:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    casts = {
        field.name: f"CAST({quoted(source_columns[field.name])} AS {field.dataType.simpleString()})"
        for field in fields
    }
    return df.select(*named_columns(**casts))


def _get_column_names(file: CsvFileMetadata) -> list[str]:
    """Return a file's column names, using Spark's ``_c<index>`` default for unnamed columns."""
    if file.header is None:
        raise ValueError(f"{file.name}: stray quote or carriage return in the header")
    return [name or f"_c{index}" for index, name in enumerate(file.header)]


def _drop_header_rows(
    records: DataFrame, files: Sequence[CsvFileMetadata]
) -> DataFrame:
    return records.filter(
        f"line NOT IN ({', '.join(f'{file.header_line}L' for file in files)})"
    )


def _field_value_expr(index: int) -> str:
    return f"nullif(get(fields, {index}), '')"


def _malformed_record_conditions(expected_field_count: int) -> dict[str, str]:
    return {
        "stray quote or carriage return": "fields IS NULL",
        "wrong field count": f"size(fields) != {expected_field_count}",
    }


def _build_rejection_columns(rejection_conditions: dict[str, str]) -> list[Column]:
    """Build the ``REJECTION_SCHEMA`` columns, using the reason of the first matching condition."""
    cases = " ".join(
        f"WHEN {condition} THEN {string_literal(reason)}"
        for reason, condition in rejection_conditions.items()
    )
    record = "coalesce(text, array_join(fields, ','))"
    return named_columns(file_name="file", record=record, reason=f"CASE {cases} END")


def _unrefuted(
    text: DataFrame, claims: list[tuple[str, str]]
) -> dict[tuple[str, str], int]:
    """Return the non-null count for each (column, kind) candidate matching all non-null values."""
    if not claims:
        return {}
    count_exprs = []
    for name, kind in claims:
        column = quoted(name)
        all_match = f"count_if({_KIND_PREDICATES[kind](column)}) = count({column})"
        count_exprs.append(f"if({all_match}, count({column}), NULL)")
    counts = text.selectExpr(*count_exprs).first()
    return {
        candidate: count
        for candidate, count in zip(claims, counts)
        if count is not None
    }
