"""Input table names, schemas, and batch and streaming readers.

A data directory holds one ``<table>.parquet`` file or directory per table. If it is missing, batch
jobs fall back to ``<table>.csv``. Schemas list only the columns that the jobs use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epitally.session import map_concurrently
from epitally.sources.csv_files import read_validated_csv, require_valid_records
from epitally.sources.storage import exists, compute_fingerprint
from epitally.sources.stored_tables import VersionedTable

COUNT_COLUMNS = ("cases", "deaths")
MASK_ANSWERS = ("never", "rarely", "sometimes", "frequently", "always")
AREA_FEATURES = tuple(f"feature_{number:02}" for number in range(1, 17))
YEARLY_COUNTY_TABLES = {year: f"counties_{year}" for year in (2020, 2021, 2022)}

COUNTY_SCHEMA = (
    "date DATE, county STRING, state STRING, fips BIGINT, cases BIGINT, deaths BIGINT"
)

SCHEMAS = {
    "states": "date DATE, state STRING, cases BIGINT, deaths BIGINT",
    "counties": COUNTY_SCHEMA,
    **dict.fromkeys(YEARLY_COUNTY_TABLES.values(), COUNTY_SCHEMA),
    "masks": "countyfp BIGINT, "
    + ", ".join(f"{answer} DOUBLE" for answer in MASK_ANSWERS),
    "colleges": "date DATE, state STRING, college STRING, cases BIGINT",
    "facilities": (
        "facility_state STRING, latest_inmate_population BIGINT, "
        "total_inmate_cases BIGINT, total_inmate_deaths BIGINT"
    ),
    "county_updates": f"update_id BIGINT, published_at TIMESTAMP, {COUNTY_SCHEMA}",
    "county_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "area_samples": (
        f"area_id BIGINT, {', '.join(f'{name} DOUBLE' for name in AREA_FEATURES)}, label INT"
    ),
}

# Source columns that no job uses but that are preserved during conversion.
UNUSED_COLUMNS = {
    "states": "fips BIGINT",
    "colleges": "city STRING, notes STRING",
    "facilities": "facility_id BIGINT, facility_name STRING, facility_type STRING, notes STRING",
}


def resolve_table_names(table: str) -> list[str]:
    """Resolve a logical name to physical tables; ``counties`` expands to the yearly tables."""
    return list(YEARLY_COUNTY_TABLES.values()) if table == "counties" else [table]


def column_names(table: str) -> list[str]:
    """Return the column names in the table's declared schema."""
    return StructType.fromDDL(SCHEMAS[table]).names


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema; ``counties`` is a single scan over all years.

    Raises ``ValueError`` if a CSV file contains a malformed record.
    """
    paths = _resolve_table_paths(spark, data_dir, table)
    csv_paths = [path for path in paths if path.endswith(".csv")]

    def read_csv(path: str) -> DataFrame:
        validated_df = read_validated_csv(
            spark, path, SCHEMAS[table], column_names(table)
        )
        require_valid_records(validated_df)
        return validated_df.select(column_names(table))

    dfs = map_concurrently(spark, read_csv, csv_paths)
    if parquet_paths := [path for path in paths if path not in csv_paths]:
        dfs.append(spark.read.schema(SCHEMAS[table]).parquet(*parquet_paths))
    return reduce(DataFrame.union, dfs)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order given."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def compute_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a fingerprint that changes whenever the table's files change."""
    return compute_fingerprint(spark, _resolve_table_paths(spark, data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Read a table as a stream that picks up new files in its directories.

    A backlog is processed in micro-batches of about ``batch_bytes``, which limits the work lost
    if the query is interrupted.
    """
    if not exists(spark, data_dir):
        raise FileNotFoundError(data_dir)
    paths = (
        path
        for name in resolve_table_names(table)
        for path in _resolve_parquet_paths(spark, data_dir, name)
    )
    relative_paths = ",".join(path.removeprefix(data_dir).strip("/") for path in paths)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{data_dir}/{{{relative_paths}}}")
    )


def prefix_count_columns(df: DataFrame, prefix: str) -> DataFrame:
    """Rename ``cases`` and ``deaths`` to ``<prefix>_cases`` and ``<prefix>_deaths``."""
    return df.withColumnsRenamed(
        {column: f"{prefix}_{column}" for column in COUNT_COLUMNS}
    )


def _resolve_table_paths(spark: SparkSession, data_dir: str, table: str) -> list[str]:
    paths = []
    for name in resolve_table_names(table):
        base_path = f"{data_dir}/{name}"
        is_csv_only = not exists(spark, f"{base_path}.parquet") and exists(
            spark, f"{base_path}.csv"
        )
        paths += (
            [f"{base_path}.csv"]
            if is_csv_only
            else _resolve_parquet_paths(spark, data_dir, name)
        )
    return paths


def _resolve_parquet_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths of a converted table's current version, or else the plain Parquet path."""
    path = f"{data_dir}/{name}.parquet"
    return VersionedTable(spark, path, SCHEMAS[name]).folders() or [path]
