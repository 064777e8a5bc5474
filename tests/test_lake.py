"""Tests for replacing and upserting stored tables, including write failures."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, upper, when

from reelgap.sources.buckets import ensure_bucketed_table, open_bucketed_views
from reelgap.sources.folders import Folder
from reelgap.sources.lake import (
    CommitLog,
    EmptyTableError,
    Lake,
    Layout,
    MissingTableError,
)
from reelgap.sources.scratch import materialize, get_checkpoint_dir
from tests.support import assert_rows

TABLE_SCHEMA = "key int, value string"
YEARLY = f"year int, {TABLE_SCHEMA}"
BY_YEAR = Layout(["year"])


@pytest.fixture
def stored(spark, tmp_path):
    return Lake(spark, str(tmp_path)).table("silver", "things")


def test_reading_missing_table_raises(stored):
    assert not stored.exists()
    with pytest.raises(MissingTableError):
        stored.read()


def test_replacing_table_from_itself_preserves_reader_snapshot(stored, table):
    stored.replace(table(TABLE_SCHEMA, (1, "a")))
    snapshot = stored.read()
    stored.replace(
        snapshot.withColumn("value", upper("value")).withColumn("extra", lit(True))
    )
    assert_rows(stored.read(), [(1, "A", True)])
    assert_rows(snapshot, [(1, "a")])
    assert [Path(folder).name for folder in stored.unused_folders()] == [
        Path(snapshot.inputFiles()[0]).parent.name
    ]


def test_failed_write_leaves_table_unchanged(spark, stored, table):
    stored.replace(table(TABLE_SCHEMA, (1, "a")))
    value = when(col("id") < 7, "x").otherwise(raise_error("disk on fire"))
    failing_df = spark.range(8).select(
        col("id").cast("int").alias("key"), value.alias("value")
    )
    with pytest.raises(Exception, match="disk on fire"):
        stored.replace(failing_df)
    with pytest.raises(Exception, match="disk on fire"):
        stored.upsert(failing_df, ["key"])
    with pytest.raises(EmptyTableError):
        stored.replace(table(TABLE_SCHEMA), allow_empty=False)
    assert_rows(stored.read(), [(1, "a")])
    assert stored.version() == 1


@pytest.mark.parametrize("columns", [[], ["key"], ["value"], ["value", "key"]], ids=str)
def test_upsert_matches_dict_semantics_for_any_partitioning(stored, table, columns):
    batches = [
        {1: "a/b=c", 2: "007", 3: None, None: "é %41 [x],*"},
        {1: "007", 4: "new", 3: "gone"},
        {},
        {None: None, 2: "gone", 5: "gone"},
    ]
    expected, is_not_deleted = {}, ~col("value").eqNullSafe("gone")
    for batch_no, changes in enumerate(batches):
        updates = table(
            f"{TABLE_SCHEMA}, turn int",
            *[(*change, batch_no) for change in changes.items()],
        )
        stored.upsert(updates, ["key"], Layout(columns), keep=is_not_deleted)
        expected |= {key: (key, value, batch_no) for key, value in changes.items()}
        assert_rows(
            stored.read(), [row for row in expected.values() if row[1] != "gone"]
        )
    assert stored.version() == 3


def test_upsert_does_not_read_or_rewrite_unaffected_partitions(stored, table):
    stored.replace(
        table(YEARLY, (2001, 1, "a"), (2002, 1, "b"), (2002, 2, "c"), (2003, 1, "d")),
        BY_YEAR,
    )
    old_partitions = stored.partitions()
    (unaffected_file,) = Path(old_partitions[("2001",)]).glob("*.parquet")
    content = unaffected_file.read_bytes()
    # Temporarily corrupt the file so that the job fails if it reads it.
    unaffected_file.write_bytes(b"no parquet")
    changes = table(YEARLY, (2002, 1, "B"), (2003, 1, None), (2004, 1, "e"))
    stored.upsert(changes, ["year", "key"], keep=col("value").isNotNull())
    assert_rows(
        stored.read().filter(col("year") > 2001),
        [(2002, 1, "B"), (2002, 2, "c"), (2004, 1, "e")],
    )
    assert unaffected_file.read_bytes() == b"no parquet"

    unaffected_file.write_bytes(content)
    assert set(stored.partitions().items()) & set(old_partitions.items()) == {
        (("2001",), str(unaffected_file.parent))
    }
    assert stored.unused_folders() == [
        old_partitions[("2002",)],
        old_partitions[("2003",)],
    ]
    assert stored.read(version=1).count() == stored.read().count() == 4


def test_read_after_upserts_is_single_scan_with_partition_pruning(
    stored, table, capsys
):
    for year in (2001, 2002, 2001):
        stored.upsert(table(YEARLY, (year, 1, "a")), ["year", "key"], BY_YEAR)
    stored.read().filter(col("year") == 2002).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    assert "= 2002" in plan.split("PartitionFilters")[1]


def test_output_file_count_scales_with_partition_size(spark, stored, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "10k",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    year = when(col("id") % 2 == 0, 2000).otherwise(2000 + col("id") % 20)
    stored.replace(
        spark.range(20_000, numPartitions=8).withColumn("year", year), BY_YEAR
    )
    n_files = {
        year: len(list(Path(folder).glob("*.parquet")))
        for (year,), folder in stored.partitions().items()
    }
    assert n_files.pop("2000") >= 4 and max(n_files.values()) <= 2


def test_replace_partitions_overwrites_only_specified_partitions(stored, table):
    stored.replace_partitions(
        table(YEARLY, (2001, 1, "a"), (2002, 1, "b")), [("2001",), ("2002",)], BY_YEAR
    )
    stored.replace_partitions(
        table(YEARLY, (2003, 1, "c")), [("2002",), ("2003",)], BY_YEAR
    )
    with pytest.raises(ValueError, match="outside the partitions"):
        stored.replace_partitions(table(YEARLY, (2001, 2, "x")), [("2003",)], BY_YEAR)
    with pytest.raises(ValueError, match="not partitioned by key"):
        stored.replace_partitions(
            table(YEARLY, (2001, 2, "x")), [("2",)], Layout(["key"])
        )
    assert_rows(stored.read(), [(2001, 1, "a"), (2003, 1, "c")])


@pytest.mark.parametrize("layout", [Layout(), BY_YEAR], ids=["whole", "partitioned"])
def test_path_exposes_current_rows_to_external_parquet_readers(stored, table, layout):
    stored.replace(table(YEARLY), layout)
    assert pq.read_table(stored.path()).to_pydict() == {
        "year": [],
        "key": [],
        "value": [],
    }
    stored.upsert(table(YEARLY, (2001, 1, "a"), (2002, 1, "b")), ["year", "key"])
    stored.upsert(table(YEARLY, (2002, 1, "B")), ["year", "key"])
    assert sorted(duckdb.sql(f"FROM '{stored.path()}/*.parquet'").fetchall()) == [
        (2001, 1, "a"),
        (2002, 1, "B"),
    ]
    assert stored.path() == stored.path() and stored.version() == 3


def test_staleness_follows_lineage_across_layers_and_self_references(
    spark, table, tmp_path
):
    lake = Lake(spark, str(tmp_path))
    empty_df = table(TABLE_SCHEMA)
    lake["bronze/raw"].replace(empty_df)
    lake["silver/clean"].replace(
        empty_df, inputs={"bronze/raw": 1, "bronze/optional": 0}
    )
    lake["silver/clean"].replace(empty_df, inputs={"silver/clean": 1})
    lake["gold/summary"].replace(empty_df, inputs={"silver/clean": 2})
    assert lake.why_stale(lake.versions("silver", "gold")) == {}
    assert lake.why_stale({"silver/clean": 1}) == {"silver/clean": ["silver/clean"]}
    lake["bronze/optional"].replace(empty_df)
    assert lake.why_stale({"gold/summary": 1}) == {
        "gold/summary": ["gold/summary", "silver/clean", "bronze/optional"]
    }


def test_conflicting_concurrent_commit_is_rejected(spark, tmp_path):
    commit_log = CommitLog(Folder(spark, str(tmp_path)))
    base_commit = commit_log.add({"by": "nobody"}, after=None)
    commit_log.add({"by": "fast"}, after=base_commit)
    with pytest.raises(FileExistsError):
        commit_log.add({"by": "slow"}, after=base_commit)
    assert commit_log.latest()["by"] == "fast"


def test_only_committed_tables_are_registered_as_views(spark, tmp_path, stored, table):
    stored.replace(table(TABLE_SCHEMA, (1, "a")))
    (tmp_path / "gold" / "abandoned" / "data-1").mkdir(parents=True)
    assert Lake(spark, str(tmp_path)).open_views() == ["things"]
    assert_rows(spark.sql("SELECT value FROM things"), [("a",)])


def test_bucketed_views_join_without_shuffle_reuse_files_after_drop_and_reflect_writes(
    spark, table, tmp_path, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lake = Lake(spark, str(tmp_path / "a film's lake"))
    fact_schema = "title_id string, platform string, n int"
    lake["silver/films"].replace(
        table("title_id string, year int", *[(f"tt{n}", 2000 + n) for n in range(9)])
    )
    lake["silver/votes"].replace(
        table(fact_schema, ("tt1", "a", 1), ("tt1", "b", 2), ("tt7", "a", 4)),
        Layout(["platform"]),
    )
    lake["gold/summary"].replace(table("n int", 7))
    query = "SELECT title_id, year, sum(n) FROM votes JOIN films USING (title_id) GROUP BY ALL"

    assert open_bucketed_views(lake, n_buckets=3) == ["films", "summary", "votes"]
    files = sorted(spark.table("films").inputFiles())
    spark.sql(f"DROP TABLE {ensure_bucketed_table(lake['silver/films'], 3)}")
    lake["silver/votes"].upsert(
        table(fact_schema, ("tt7", "b", 8)), ["title_id", "platform"]
    )
    open_bucketed_views(lake, n_buckets=3)
    assert sorted(spark.table("films").inputFiles()) == files

    spark.sql(query).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert_rows(spark.sql(query), [("tt1", 2001, 3), ("tt7", 2007, 12)])


def test_materialize_writes_to_checkpoint_dir(spark, table):
    df = materialize(table(TABLE_SCHEMA, (1, "a")))
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file
        for file in df.inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
