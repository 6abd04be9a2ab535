"""Synthetic input tables for the tests. All names, counts and malformed lines are fictional."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.sources.tables import SCHEMAS, YEARLY_COUNTY_TABLES

STORED_TABLES = [name for name in SCHEMAS if name != "counties"]

_ARROW_TYPES = {
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
}

HEADER = "date,county,state,fips,cases,deaths"

# Raw CSV lines, most deliberately malformed, mapped to their expected error (None if valid).
LINES = {
    "2021-01-02,Lake,Avon,01001,10,1": None,
    '"2021-01-02","Lake, ""Old""","Île","007","-3",""': None,
    ",,,,,": None,
    '0001-01-01, Lake ,"""",999999999999999999,-0,0': None,
    "1582-10-10,back\\slash,'Avon',1,2,3": None,
    "2024-02-29,Lake,Avon,1,2,3": None,
    "": "bad_shape",
    "2021-01-02,Lake,Avon,1,2": "bad_shape",
    "2021-01-02,Lake,Avon,1,2,3,": "bad_shape",
    "2021-01-02,Lake,Avon,1,2,3,4,5,6": "bad_shape",
    '2021-01-02,"Lake,Avon,1,2,3': "bad_shape",
    '2021-01-02,La"ke,Avon,1,2,3': "bad_shape",
    '2021-01-02, "Lake",Avon,1,2,3': "bad_shape",
    '2021-01-02,"La"ke",Avon,1,2,3': "bad_shape",
    'nonsense,"Lake,Avon",1,2,n/a': "bad_shape",
    HEADER: "bad_date",
    "2021-02-29,Lake,Avon,1,2,3": "bad_date",
    "1500-02-29,Lake,Avon,1,2,3": "bad_date",
    "0000-01-01,Lake,Avon,1,2,3": "bad_date",
    "2021-1-2,Lake,Avon,1,2,3": "bad_date",
    "2021-01-02 ,Lake,Avon,1,2,n/a": "bad_date",
    "01/02/2021,Lake,Avon,1,2,3": "bad_date",
    "2021-01-02,Lake,Avon,+1,2,3": "bad_number",
    "2021-01-02,Lake,Avon,,12.5,": "bad_number",
    '2021-01-02,Lake,Avon,1,"1,234",3': "bad_number",
    "2021-01-02,Lake,Avon,1,2,1000000000000000000": "bad_number",
    "2021-01-02,Lake,Avon,1,2,3\r": "bad_number",
    ",Lake,Avon,1,-,3": "bad_number",
    "2021-01-02,Lake,Avon,1,٣,3": "bad_number",
}


def make_arrow_table(table: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in the column order of the table's declared schema."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write(folder: Path, **rows) -> str:
    """Write every stored table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in STORED_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with frequent key collisions and nulls throughout."""
    rng = random.Random(seed)

    def sample(values):
        return None if rng.random() < 0.08 else rng.choice(values)

    dates = [date(2020, 12, 25) + timedelta(days=n * n) for n in range(12)]
    states = [
        "Great Ossivar",
        "Great Ossivar ",
        "AVON",
        "Avon",
        "avon",
        "Île",
        "Zed",
        "𝒵",
        "ﬁ",
        "",
    ]
    names = ["Lake", "lake", "Hill, Upper", 'Old "Town"', "Émile", *map(str, range(8))]
    counts = [0, 0, 0, 0, -7, 1, 3, 32, 160, 2**40, *range(50, 60)]
    rates = [math.nan, math.inf, -math.inf, -0.5, *(n / 10 for n in range(11))]

    def make_county_row():
        state = sample([*states, "Nowhere"])
        return (
            sample(dates),
            sample(names),
            state,
            sample(range(12)),
            sample(counts),
            sample(counts),
        )

    def make_rows(count, row_factory):
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 5)

    def make_area_features():
        return (
            0.5,
            sample([0.0, 0.25, 0.25, 0.25, -1e6, math.nan]),
            *rng.choices([0.0, 1.0], k=14),
        )

    def make_timestamp():
        return datetime(2022, 1, 1, rng.randrange(3), tzinfo=UTC)

    updates = [
        (update_id, make_timestamp(), *make_county_row())
        for update_id in rng.sample(range(9000), 900)
    ]
    files = {
        "mixed.csv": [HEADER, *LINES, *LINES],
        "header-only.csv": [HEADER],
        "no-header.csv": ["1999-01-01,Lake,Avon,1,2,3", "n/a"],
    }
    return {
        "states": [
            *make_rows(
                150,
                lambda: (sample(dates), sample(states), sample(counts), sample(counts)),
            ),
            (dates[0], "Lone", 5, 1),
        ],
        **{
            table: make_rows(300, make_county_row)
            for table in YEARLY_COUNTY_TABLES.values()
        },
        "masks": make_rows(
            16, lambda: (sample(range(3, 15)), *(sample(rates) for _ in range(5)))
        ),
        "colleges": make_rows(
            80,
            lambda: (
                sample(dates),
                sample(states),
                sample([*names, ""]),
                sample(counts),
            ),
        ),
        "facilities": [
            *make_rows(
                80,
                lambda: (
                    sample(states),
                    sample(counts),
                    sample(counts),
                    sample(counts),
                ),
            ),
            (None, None, None, None),
            (None, 0, None, None),
        ],
        "county_updates": updates + rng.choices(updates, k=300),
        "area_samples": [
            (sample_id, *features, sample([0, 0, 1, 1, 2]))
            for sample_id, features in enumerate(
                make_rows(100, make_area_features) * 2, -50
            )
        ],
        "county_csv_lines": [
            (file_name, line_number, line)
            for file_name, lines in files.items()
            for line_number, line in enumerate(lines, 1)
        ],
    }
