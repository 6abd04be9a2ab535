"""Test that table writes are idempotent and atomic, and leave existing data untouched."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from epitally.plans import features_sql, ingest, ingest_sql
from epitally.plans.extracts_sql import COUNTY_ROWS_SQL
from epitally.sources import stored_tables
from epitally.sources.storage import make_scratch_path, get_shared_root, write_once
from epitally.sources.stored_tables import AppendOnlyTable, VersionedTable
from epitally.sources.tables import YEARLY_COUNTY_TABLES, read_table, read_tables
from epitally.streaming.latest_counts import LatestCountStream
from epitally.study.stores import CountyFeatureStore, CountySeries
from tests import made_up_tables
from tests.support import assert_same_rows, run_sql


def make_failing_dataframe(spark):
    return spark.range(10, numPartitions=2).selectExpr(
        "if(id < 9, id, raise_error('stop')) AS id"
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    context.setCheckpointDir = lambda path: setattr(context, "chosen", path)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_shared_checkpoint_dir():
    cluster_session = make_stub_session("yarn", "hdfs:///shared/")
    assert make_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")
    assert cluster_session.sparkContext.chosen == "hdfs:///shared/"


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_root(make_stub_session("local[2]", None))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session("yarn", None))


def test_write_once_is_atomic_and_idempotent(spark, tmp_path):
    path = str(tmp_path / "result")
    with pytest.raises(Exception, match="stop"):
        write_once(make_failing_dataframe(spark), path)
    assert not Path(path).exists()
    assert write_once(spark.range(3), path)
    assert not write_once(spark.range(5), path)
    assert ids(spark.read.parquet(path)) == [0, 1, 2]


def test_append_only_table_ignores_duplicate_tags_and_uncommitted_writes(
    spark, tmp_path
):
    table = AppendOnlyTable(spark, str(tmp_path), "id BIGINT")
    spark.range(100).write.parquet(str(tmp_path / "_staging-of-a-killed-job"))
    assert ids(table.read()) == []
    for df, tag in [
        (spark.range(2), "a"),
        (spark.range(9), "a"),
        (spark.range(1), "7"),
    ]:
        table.append(df, tag)
    assert ids(table.read()) == [0, 0, 1]
    with pytest.raises(ValueError, match="tag"):
        table.append(spark.range(1), "../elsewhere")


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", partition="id div 10")
    table.write(spark.range(0, 30, 5), "first")
    table.merge(
        spark.range(11, 13), lambda target, source: target.union(source), "second"
    )
    table.merge(
        spark.range(11, 13), lambda target, source: target.union(source), "second"
    )
    with pytest.raises(Exception, match="stop"):
        table.write(make_failing_dataframe(spark), "third")
    assert table.tags() == ["first", "second"]
    assert ids(table.read_changed("second")) == [10, 11, 12, 15]
    assert ids(table.read()) == [0, 5, 10, 11, 12, 15, 20, 25]
    assert ids(table.read(as_of="first")) == [0, 5, 10, 15, 20, 25]
    with pytest.raises(ValueError, match="not partitioned by"):
        VersionedTable(spark, str(tmp_path), "id BIGINT", partition="id div 5").read()


def test_read_does_not_list_version_directories(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT", partition="id")
    for value in range(3):
        table.write(spark.range(value, value + 1), str(value))
    calls, list_folder = [], stored_tables.list_folder
    monkeypatch.setattr(
        stored_tables,
        "list_folder",
        lambda *args: calls.append(args[1]) or list_folder(*args),
    )
    assert (ids(table.read()), calls) == ([0, 1, 2], [str(tmp_path)])


def test_change_log_is_compacted_when_larger_than_base(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id BIGINT")
    folder_counts = []
    for version in range(10):
        table.log(
            spark.range(version, version + 2, numPartitions=1),
            lambda df: df.distinct(),
            str(version),
        )
        folder_counts.append(len(table.folders()))
    assert folder_counts == [*range(1, 9), 1, 2]
    assert ids(table.read().distinct()) == list(range(11))


@pytest.mark.parametrize(
    "job",
    [
        ingest.county_csv_ingest,
        ingest.county_updates_upsert,
        ingest.incremental_county_features,
    ],
    ids=lambda job: job.__name__,
)
def test_rejects_different_input_under_existing_name(
    spark, empty_dir, small_dir, tmp_path, job
):
    job(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        job(spark, small_dir, str(tmp_path))


def test_update_batch_avoids_write_amplification(spark, medium_dir, tmp_path):
    counties_df, updates_df = read_tables(
        spark, medium_dir, "counties", "county_updates"
    )
    series = CountySeries(spark, f"{tmp_path}/series")
    stream = LatestCountStream(spark, str(tmp_path))
    series.start_from(counties_df)
    stream.apply(updates_df, "backlog")
    series.merge(updates_df.limit(100))
    stream.apply(updates_df.limit(100), "batch")
    for table in (series.table, stream.latest):
        assert (
            0
            < table.read_changed(table.tags()[-1]).count()
            <= 100
            < table.read().count() / 5
        )


def test_cleanup_retains_previous_runs_and_referenced_versions(spark, tmp_path):
    previous, table = (
        VersionedTable(spark, str(tmp_path), "id BIGINT", "id % 2") for _ in range(2)
    )
    previous.write(spark.range(2), "earlier")
    for value in (3, 4, 6, 8):
        table.write(spark.range(value, value + 1), str(value))
        table.remove_superseded()
    assert table.tags() == ["earlier", "3", "6", "8"]
    assert ids(table.read()) == [3, 8]


def test_union_yearly_overwrites_existing_series(
    spark, small_dir, awkward_dir, tmp_path
):
    ingest.union_yearly(spark, small_dir, str(tmp_path))
    stored_df = ingest.union_yearly(spark, awkward_dir, str(tmp_path))
    assert_same_rows(stored_df, run_sql(COUNTY_ROWS_SQL, awkward_dir))


def test_upsert_handles_out_of_order_and_replayed_batches(spark, awkward_dir, tmp_path):
    counties_df, updates_df = read_tables(
        spark, awkward_dir, "counties", "county_updates"
    )
    for predicate in (
        "hour(published_at) = 2",
        "update_id % 2 = 0",
        "hour(published_at) < 2",
        "true",
    ):
        series = CountySeries(spark, str(tmp_path))
        series.start_from(counties_df)
        series.merge(updates_df.filter(predicate))
    assert_same_rows(
        series.read(), run_sql(ingest_sql.UPSERTED_COUNTY_ROWS_SQL, awkward_dir)
    )


def test_feature_store_ingests_each_year_once_without_rereading(
    spark, awkward_dir, tmp_path
):
    data_dir = made_up_tables.write(
        tmp_path / "data", **made_up_tables.make_edge_case_tables()
    )
    masks_df, states_df = read_tables(spark, data_dir, "masks", "states")
    for table in YEARLY_COUNTY_TABLES.values():
        for _ in range(2):
            store = CountyFeatureStore(spark, str(tmp_path / "features"))
            store.add(table, read_table(spark, data_dir, table), masks_df, states_df)
        Path(data_dir, f"{table}.parquet").write_text("no longer readable")
    expected = run_sql(features_sql.COUNTY_FEATURES_SQL, awkward_dir)
    assert_same_rows(store.features().drop("pairs"), expected)
