"""Test CSV I/O and raw line parsing. All data is synthetic, and some is deliberately malformed."""

import csv
import math
import random
from datetime import date

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from epitally.plans.ingest import county_csv_ingest
from epitally.session import create_small_dataframe
from epitally.sources import csv_files
from epitally.sources.county_lines import CountyIngestStore, parse_lines
from epitally.sources.csv_files import (
    conform_to_schema,
    read_validated_csv,
    read_csv,
    read_csv_as_text,
    write_csv,
)
from epitally.sources.tables import read_table
from tests import support
from tests.made_up_tables import LINES
from tests.support import assert_same_rows, collect_sorted_tuples


def test_round_trip_preserves_types_and_values(spark, tmp_path):
    texts = [
        " outer ",
        "a,b",
        'say "hi"',
        '"',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        "#x",
        "Île 𝒵",
        "null",
    ]
    numbers = [0.1, -1e-300, math.nan, math.inf, -math.inf, 3.0]
    rows = [
        (
            text,
            date(1 + 200 * i, 1, 1),
            (-1) ** i * (2**63 - 1),
            numbers[i % len(numbers)],
        )
        for i, text in enumerate([*texts, "long " * 5000])
    ]
    df = create_small_dataframe(
        spark, [*rows, (None,) * 4], "`a.b` STRING, day DATE, n BIGINT, x DOUBLE"
    )
    write_csv(df, str(tmp_path / "table.csv"))
    assert_same_rows(read_csv(spark, str(tmp_path / "table.csv")), df)


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(st.text('",\n\r\t\\ #a ﻿', min_size=1), min_size=60, max_size=80))
def test_round_trip_preserves_special_characters(spark, tmp_path_factory, texts):
    path = str(tmp_path_factory.mktemp("csv") / "texts.csv")
    df = create_small_dataframe(
        spark, zip(texts, reversed(texts)), "first STRING, last STRING"
    )
    write_csv(df.coalesce(1), path)
    assert_same_rows(read_csv_as_text(spark, path), df)


def test_infers_first_type_matching_all_column_values(spark, tmp_path):
    value_pairs_by_type = {
        "date": [("2021-01-02", ""), ("", "2021-01-02")],
        "bigint": [("007", "-3"), ("", "+1")],
        "double": [("1", "2.5"), ("1", "NaN"), ("1e3", ".5"), ("1", "9" * 20)],
        "string": [
            ("", ""),
            ("1", " 1"),
            ("1", "1d"),
            ("true", "false"),
            ("2021-01-02", "2021-02-30"),
            ("2021-01-02", "2021"),
            ("2021-01-02", "2021-01-02T03:04:05"),
        ],
    }
    dtypes, values = zip(
        *((t, v) for t, pairs in value_pairs_by_type.items() for v in pairs)
    )
    repeated_line, last_line = (",".join(fields) for fields in zip(*values))
    header = ",".join(f"c{i}" for i in range(len(dtypes)))
    (tmp_path / "kinds.csv").write_text(
        "\n".join([header, *[repeated_line] * 500, last_line])
    )
    df = read_csv(spark, str(tmp_path / "kinds.csv"))
    assert tuple(sql_type for _, sql_type in df.dtypes) == dtypes
    assert len(df.collect()) == 501


def test_unions_files_by_position_and_infers_common_schema(spark, tmp_path):
    contents = {
        "a.csv": "id,x\n1,\n1,\n",
        "b.csv": "ID,other\r\n2,2.5\r\n",
        "c.csv": "id,x\n",
    }
    for name, text in contents.items():
        (tmp_path / name).write_text(text, newline="")
    df = read_csv(spark, [str(tmp_path / name) for name in contents])
    assert df.dtypes == [("id", "bigint"), ("x", "double")]
    assert collect_sorted_tuples(df) == [(1, None), (1, None), (2, 2.5)]


def test_unions_files_by_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,x\n1,a\n")
    (tmp_path / "b.csv").write_text("x,id\nb,2\n")
    df = read_csv(spark, [f"{tmp_path}/a.csv", f"{tmp_path}/b.csv"], by_name=True)
    assert collect_sorted_tuples(df) == [(1, "a"), (2, "b")]


def test_splits_large_file_into_multiple_partitions(spark, tmp_path):
    lines = "".join(f'{i},"a, ""b"""\n' for i in range(2000))
    (tmp_path / "big.csv").write_text("id,note\n" + lines)
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = read_csv_as_text(spark, str(tmp_path / "big.csv"))
        assert df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert collect_sorted_tuples(df.groupBy("note").count()) == [('a, "b"', 2000)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reassembles_multiline_records_across_splits(spark, tmp_path, line_end):
    rng = random.Random(0)
    tokens = ["a", " ", ",", '"', "\n", "\r\n", "\n\n", "é"]
    records = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in range(3)
        )
        for _ in range(400)
    ]
    records.insert(150, ("longer than a block", "a,b\n" * 700, None))
    for i, chunk in enumerate([records[:300], records[300:]]):
        with open(tmp_path / f"{i}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["a.b", "c d", "e"], *chunk, []]
            )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        df = read_csv_as_text(spark, str(tmp_path))
        assert "FileScan csv" not in support.get_final_plan(df)
    assert_same_rows(
        df,
        create_small_dataframe(spark, records, "`a.b` STRING, `c d` STRING, e STRING"),
    )


@pytest.mark.parametrize(
    ("text", "rows"),
    [
        ("a,b\r\n1,2\n3,4\n5,6\n", [("1", "2"), ("3", "4"), ("5", "6")]),
        ("a,b\n1,2\r\n3,4\r\n5,6\n", [("1", "2"), ("3", "4"), ("5", "6")]),
        ('a,b\r\n1,"x\r\ny"\r\n2,z\r\n', [("1", "x\r\ny"), ("2", "z")]),
        ("a\nx\n \na\n", [(" ",), ("a",), ("x",)]),
        ('\na,b\n1,"x\ny"\n2,z', [("1", "x\ny"), ("2", "z")]),
    ],
    ids=[
        "CRLF header",
        "CRLF rows",
        "quoted CRLF",
        "blank and header as values",
        "empty first line",
    ],
)
def test_handles_mixed_line_endings_and_blank_lines(spark, tmp_path, text, rows):
    (tmp_path / "lines.csv").write_text(text, newline="")
    assert collect_sorted_tuples(read_csv_as_text(spark, str(tmp_path))) == rows


@settings(max_examples=2, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.randoms(use_true_random=True))
def test_result_is_independent_of_split_size(spark, tmp_path_factory, rng):
    def encode_field(value):
        skip_quoting = not set(value) & set(',"\r\n') and rng.random() < 0.8
        return value if skip_quoting else '"' + value.replace('"', '""') + '"'

    tokens = ["a", " ", ",", '"', '",', ',"', "\n", "\r\n", "\r"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in "ab"]
        for _ in range(60)
    ]
    lines = [
        "\r\n" * 40 + "a,b",
        *(",".join(map(encode_field, record)) for record in records),
    ]
    path = tmp_path_factory.mktemp("csv") / "mixed.csv"
    line_endings = ["\n", "\r\n", "\n\n", "\r\n\r\n\n"]
    path.write_text(
        "".join(line + rng.choice(line_endings) for line in lines), newline=""
    )
    expected = create_small_dataframe(
        spark, ((a or None, b or None) for a, b in records), "a STRING, b STRING"
    )
    for split_size in ("37", "300", "128m"):
        with support.settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            assert_same_rows(read_csv_as_text(spark, str(path)), expected)


@pytest.mark.parametrize(
    "text",
    [
        'a,b\n1,5" tall\n2,x\n',
        'a,b\n1,"never closed\n2,x\n',
        "a,b\r1,2\r3,4\r",
        "a,b\n1\n",
    ],
    ids=["stray quote", "unclosed quote", "carriage returns only", "short record"],
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, text):
    (tmp_path / "odd.csv").write_text(text, newline="")
    with pytest.raises(ValueError, match="odd.csv: (stray|wrong)"):
        read_csv_as_text(spark, str(tmp_path))


def test_malformed_records_are_isolated_and_read_stays_parallel(spark, tmp_path):
    quote_error = "stray quote or carriage return"
    field_count_error = "wrong field count"
    expected_errors = {
        '1,5" tall': quote_error,
        '2,"open': quote_error,
        "3": field_count_error,
        "x,y": "id is not a bigint",
        '4,"end': quote_error,
    }
    valid_records = [f'{i},"a\nb"' if i % 50 == 25 else f"{i},c" for i in range(500)]
    lines = [
        line
        for i, bad_record in enumerate(expected_errors)
        for line in (
            *valid_records[100 * i : 100 * i + 99],
            bad_record,
            valid_records[100 * i + 99],
        )
    ]
    (tmp_path / "first.csv").write_text("\n".join(["ID,Note", *lines]))
    (tmp_path / "second.csv").write_text("extra,id\nignored,500\n")
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_validated_csv(
            spark, str(tmp_path), "id BIGINT, note STRING", required=["id"]
        )
    assert (
        dict(df.filter("reason IS NOT NULL").select("record", "reason").collect())
        == expected_errors
    )
    assert collect_sorted_tuples(df.filter("reason IS NULL").select("id")) == list(
        zip(range(501))
    )

    (tmp_path / "first.csv").write_text(
        "\n".join(["id,note", '9,5" tall', *["1,c"] * 1000])
    )
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        df = read_validated_csv(
            spark, str(tmp_path / "first.csv"), "id BIGINT", required=["id"]
        )
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_conform_to_schema_ignores_case_and_extra_columns_but_rejects_missing_columns(
    spark,
):
    df = create_small_dataframe(
        spark, [("x", 1001, 1)], "extra STRING, COUNTYFP BIGINT, NEVER BIGINT"
    )
    assert conform_to_schema(df, "countyfp BIGINT, never DOUBLE").dtypes == [
        ("countyfp", "bigint"),
        ("never", "double"),
    ]
    with pytest.raises(ValueError, match="always"):
        conform_to_schema(df, "always DOUBLE")


def test_parse_lines_returns_values_or_first_error(spark):
    long_line = ',"' + 'a""' * 50_000 + '",,,,'
    lines_df = create_small_dataframe(
        spark, zip([*LINES, long_line]), "line_text STRING"
    )
    parsed = {
        row.pop("line_text"): row for row in parse_lines(lines_df).toArrow().to_pylist()
    }
    assert parsed.pop(long_line)["county"] == 'a"' * 50_000
    assert {line: row.pop("problem") for line, row in parsed.items()} == LINES
    assert [tuple(parsed[line].values()) for line in list(LINES)[:4]] == [
        (date(2021, 1, 2), "Lake", "Avon", 1001, 10, 1),
        (date(2021, 1, 2), 'Lake, "Old"', "Île", 7, -3, None),
        (None,) * 6,
        (date(1, 1, 1), " Lake ", '"', 10**18 - 1, 0, 0),
    ]
    assert all(
        set(parsed[line].values()) == {None} for line, error in LINES.items() if error
    )


def test_ingest_is_idempotent_and_quarantine_preserves_raw_lines(
    spark, awkward_dir, tmp_path
):
    first_result = county_csv_ingest(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(county_csv_ingest(spark, awkward_dir, str(tmp_path)), first_result)
    quarantine_df = CountyIngestStore(spark, str(tmp_path)).quarantine.read()
    rows = (
        quarantine_df.filter("file_name = 'mixed.csv'")
        .select("line_text", "problem")
        .collect()
    )
    assert dict(rows) == {line: error for line, error in LINES.items() if error}


def test_inference_checks_fallback_types_only_for_columns_failing_initial_type(
    spark, monkeypatch
):
    calls, check_types = [], csv_files._unrefuted
    monkeypatch.setattr(
        csv_files,
        "_unrefuted",
        lambda *args: calls.append(args[1]) or check_types(*args),
    )
    text_df = spark.range(500, numPartitions=1).selectExpr(
        "string(id) AS a",
        "if(id = 400, '0.5', string(id)) AS b",
        "if(id = 400, 'x', string(id)) AS c",
        "if(id = 400, '7', NULL) AS d",
        "string(NULL) AS e",
    )
    column_types = csv_files.infer_column_kinds(text_df)
    assert column_types == {
        "a": "integer",
        "b": "float",
        "c": "text",
        "d": "integer",
        "e": "text",
    }
    assert calls[2:] == [[("b", "float"), ("c", "float"), ("d", "integer")]]


def test_file_metadata_query_does_not_sort_records(spark, tmp_path, monkeypatch):
    (tmp_path / "rows.csv").write_text("a,b\n1,2\n")
    df_class, collected_dfs = type(spark.range(0)), []
    with monkeypatch.context() as patch:
        collect = df_class.collect
        patch.setattr(
            df_class,
            "collect",
            lambda self: collected_dfs.append(self) or collect(self),
        )
        read_csv_as_text(spark, str(tmp_path / "rows.csv"))
    assert "Sort" not in support.get_final_plan(*collected_dfs)
