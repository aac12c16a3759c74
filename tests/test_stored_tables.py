"""Test that writes to stored tables are atomic."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starward.scratch import checkpoint_and_measure, new_scratch_path
from starward.sources.csv_export import export_csv
from starward.sources.frames import create_small_df
from starward.sources.stored import StoredTable, TableSpec
from tests.support import values

NUMBERS_SPEC = TableSpec("numbers", {"id": "bigint"})
PARTITIONED_SPEC = TableSpec(
    "numbers", {"id": "bigint", "part": "int"}, partition_by="part"
)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(spark, tmp_path, NUMBERS_SPEC)
    table.replace(table.stage(spark.range(3)), last_id=2)
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path, PARTITIONED_SPEC)
    assert not table.exists
    assert table.read().dtypes == [("id", "bigint"), ("part", "int")]
    assert table.read().isEmpty()


def test_staged_rows_are_invisible_until_committed(spark, tmp_path, table):
    reader = StoredTable(spark, tmp_path, NUMBERS_SPEC)
    staged_write = table.stage(spark.range(3, 5))
    assert (values(reader.read(), "id"), reader.notes) == ([0, 1, 2], {"last_id": 2})
    table.append(staged_write, last_id=4)
    assert (values(reader.read(), "id"), reader.notes) == (
        [0, 1, 2, 3, 4],
        {"last_id": 4},
    )


def test_reads_have_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(table.stage(snapshot_df.selectExpr("id + 10 AS id")))
    assert (values(snapshot_df, "id"), values(table.read(), "id")) == (
        [0, 1, 2],
        [10, 11, 12],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, table):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('lost')) AS id"
    )
    with pytest.raises(PySparkException):
        table.stage(failing_df)
    assert values(StoredTable(spark, tmp_path, NUMBERS_SPEC).read(), "id") == [0, 1, 2]


def test_conflicting_commit_is_rejected(spark, tmp_path, table):
    concurrent_writer = StoredTable(spark, tmp_path, NUMBERS_SPEC)
    stale_write = table.stage(spark.range(1))
    concurrent_writer.replace(concurrent_writer.stage(spark.range(2)))
    with pytest.raises(FileExistsError):
        table.replace(stale_write)
    assert values(table.read(), "id") == [0, 1]


def test_replace_overwrites_only_specified_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path, PARTITIONED_SPEC)
    table.replace(table.stage(spark.range(4).selectExpr("id", "nullif(id, 0) AS part")))
    unchanged_paths = {
        path for path in table.paths() if not path.endswith(("=1", "=2"))
    }
    table.replace(
        table.stage(spark.range(9, 10).selectExpr("id", "1 AS part")), partitions=[1, 2]
    )
    assert values(table.read()) == [(0, None), (3, 3), (9, 1)]
    assert values(table.read([3])) == [(3, 3)]
    assert unchanged_paths < set(table.paths())


def test_rejects_accumulate_across_loads_and_are_replaced_on_rerun(spark, tmp_path):
    table = StoredTable(
        spark, tmp_path, replace(NUMBERS_SPEC, reject_columns={"id": "bigint"})
    )

    def load(name: str, start: int, end: int) -> None:
        reject_expr = expr("if(id % 2 = 1, struct(id), NULL)")
        df = spark.range(start, end).withColumn("reject", reject_expr)
        table.replace(table.stage(df), load_name=name)

    load("monday", 0, 2)
    load("tuesday", 2, 4)
    load("tuesday", 4, 6)
    assert (values(table.read(), "id"), values(table.quarantine(), "id")) == (
        [4],
        [1, 5],
    )
    table.reset()
    assert table.exists and table.read().isEmpty() and table.quarantine().isEmpty()


def test_unused_paths_exclude_current_and_staged_writes(spark, table):
    superseded_paths = table.paths()
    table.replace(table.stage(spark.range(1)))
    table.stage(spark.range(2))
    assert table.unused_paths() == superseded_paths


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        ' a "b", c ',
        "x\r\ny",
        "x\ny\n",
        "x\ry",
        "back\\slash\\",
        "#1",
        '"',
        "\t",
        "é😀",
    ]
    rows = [(text, i) for i, text in enumerate(texts)]
    export = export_csv(
        create_small_df(spark, rows, {"text": "string", "id": "int"}), tmp_path, "out"
    )
    assert values(export.read()) == sorted(rows)


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export = export_csv(spark.range(2), tmp_path, "numbers")
    with pytest.raises(PySparkException):
        export_csv(
            spark.range(1).selectExpr("string(raise_error('lost'))"),
            tmp_path,
            "numbers",
        )
    assert values(export.read(), "id") == [0, 1]


def test_deletes_apply_only_to_earlier_rows_and_compaction_purges_them(spark, tmp_path):
    table = StoredTable(spark, tmp_path, replace(PARTITIONED_SPEC, row_id="id"))

    def apply_changes(rows: list[tuple], deleted_ids: list[int]) -> None:
        deletes_df = create_small_df(
            spark, [(row_id,) for row_id in deleted_ids], {"id": "bigint"}
        )
        table.append(
            table.stage(
                create_small_df(spark, rows, PARTITIONED_SPEC.columns),
                removing=deletes_df,
            )
        )

    apply_changes([(1, 1), (2, 1), (3, 1)], [])
    apply_changes([(2, 2)], [2, 3])
    apply_changes([(3, 1)], [])
    assert values(table.read()) == [(1, 1), (2, 2), (3, 1)]
    assert values(table.read([1], version=2)) == [(1, 1)]
    assert table.unused_paths() and not any(
        "v000002" in path for path in table.unused_paths()
    )
    table.compact()
    assert values(table.read()) == [(1, 1), (2, 2), (3, 1)]
    assert all("write=v000004" in path for path in table.read().inputFiles())


def test_finds_latest_version_after_many_commits(spark, tmp_path, table):
    for _ in range(20):
        table.reset()
        assert StoredTable(spark, tmp_path, NUMBERS_SPEC).version == table.version
    assert table.version == 21


def test_scratch_data_is_stored_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = spark.range(5)
    checkpointed_df, metrics = checkpoint_and_measure(df, total=F.sum("id"))
    assert (metrics, checkpointed_df.count()) == ({"total": 10}, 5)
    assert any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert new_scratch_path(spark, "job").startswith(f"file:{checkpoint_dir}/")


def test_nearby_deleted_ids_share_bitmask_row(spark, tmp_path):
    table = StoredTable(spark, tmp_path, replace(NUMBERS_SPEC, row_id="id"))
    table.append(table.stage(spark.range(-128, 128)))
    staged_write = table.stage(
        spark.range(0), removing=table.read().filter("id % 3 = 0")
    )
    table.append(staged_write)
    assert list(staged_write.removals.values()) == [4]
    assert values(table.read(), "id") == [
        row_id for row_id in range(-128, 128) if row_id % 3
    ]


def test_supports_delete_files_without_bitmasks(spark, tmp_path):
    table = StoredTable(spark, tmp_path, replace(NUMBERS_SPEC, row_id="id"))
    table.append(table.stage(spark.range(4)))
    folder = "removed/write=v000002-plain"
    spark.range(1, 3).toDF("removed_id").write.parquet(f"{tmp_path}/numbers/{folder}")
    table.append(replace(table.stage(spark.range(0)), removals={folder: 2}))
    assert values(table.read(), "id") == [0, 3]
