from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from daybook.folders import scratch_folder, scratch_removed_afterwards
from daybook.operators.reuse import materialize
from daybook.sinks.warehouse import Table, TableSpec
from tests.support.builders import FRIDAY, MONDAY, TUESDAY
from tests.support.results import collect_sorted_rows

SPEC = TableSpec("lines", "business_date date, folder string, lots bigint")
STORED_ROWS = [(FRIDAY, None, 3), (FRIDAY, "a", 1), (FRIDAY, "b", 2), (MONDAY, "a", 4)]


@pytest.fixture
def lines(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SPEC.schema)


@pytest.fixture
def table(warehouse, lines) -> Table:
    warehouse[SPEC].append(lines(*STORED_ROWS))
    return warehouse[SPEC]


def test_read_missing_table_returns_empty_dataframe_with_schema(warehouse):
    assert warehouse[SPEC].read().dtypes == [
        ("business_date", "date"),
        ("folder", "string"),
        ("lots", "bigint"),
    ]
    assert warehouse[SPEC].read().collect() == []


def test_append_resolves_columns_by_name_and_rejects_missing_column(table, lines):
    table.append(
        lines((TUESDAY, "c", 5)).selectExpr(
            "int(lots) AS lots", "folder", "business_date"
        )
    )
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (TUESDAY, "c", 5)]
    with pytest.raises(AnalysisException):
        table.append(lines().drop("lots"))


def test_append_does_not_commit_temporary_files_from_killed_job(table, lines):
    stale_task_path = f"{table.path}/_temporary/0/task_202403010000_0001_m_000000"
    lines((FRIDAY, "killed", 9)).write.partitionBy("business_date").parquet(
        stale_task_path
    )
    table.append(lines())
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_append_new_skips_existing_keys(table, lines):
    incoming_df = lines(
        (FRIDAY, None, 9), (FRIDAY, "a", 9), (MONDAY, "b", 9), (MONDAY, "b", 9)
    )
    table.append_new(incoming_df, incoming_df.select("business_date", "folder"))
    assert collect_sorted_rows(table.read()) == [
        *STORED_ROWS,
        (MONDAY, "b", 9),
        (MONDAY, "b", 9),
    ]


def test_overwrite_drops_all_partitions(table, lines, set_conf):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(lines())
    assert collect_sorted_rows(table.read()) == []


def test_seed_does_not_overwrite_populated_table(table, lines):
    table.seed(lines())
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_seed_reruns_only_if_interrupted(warehouse, lines):
    table = warehouse[SPEC]
    with pytest.raises(PySparkException, match="stopped"):
        table.seed(lines(*STORED_ROWS).where("raise_error('stopped') IS NULL"))
    table.append(lines(STORED_ROWS[0]))
    for seed_rows in (STORED_ROWS, []):
        table.seed(lines(*seed_rows))
        assert collect_sorted_rows(table.read()) == STORED_ROWS


@pytest.mark.parametrize("new_rows", [[], [(FRIDAY, "c", 9)]])
def test_replace_partitions_preserves_other_partitions(table, lines, new_rows):
    for _ in range(2):
        table.replace_partitions(
            table.clustered(lines(*new_rows)),
            lines((FRIDAY, None, None), (TUESDAY, None, None)),
        )
        assert collect_sorted_rows(table.read()) == [*new_rows, (MONDAY, "a", 4)]


def test_replace_rows_preserves_other_rows_in_partition(table, lines):
    keys_df = lines(
        (FRIDAY, "a", 0), (FRIDAY, None, 0), (MONDAY, "a", 0), (TUESDAY, "a", 0)
    ).drop("lots")
    table.replace_rows(lines((FRIDAY, "a", 9), (TUESDAY, "a", 8)), keys_df)
    assert collect_sorted_rows(table.read()) == [
        (FRIDAY, "a", 9),
        (FRIDAY, "b", 2),
        (TUESDAY, "a", 8),
    ]
    assert not list(Path(table.path).parents[1].glob("staging/*/*"))


def test_replace_rows_recovers_from_failure_between_delete_and_write(
    table, lines, monkeypatch
):
    def fail_after_delete(self, rows, replaced):
        lines().drop("business_date").write.mode("overwrite").parquet(
            f"{self.path}/business_date={FRIDAY}"
        )
        raise InterruptedError

    updates_df = lines((FRIDAY, "a", 9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_publish", fail_after_delete)
        table.replace_rows(updates_df, updates_df.drop("lots"))
    assert collect_sorted_rows(table.read()) == [(MONDAY, "a", 4)]

    table.replace_rows(updates_df, updates_df.drop("lots"))
    table.append(lines((FRIDAY, "c", 7)))
    table.append(lines())
    assert collect_sorted_rows(table.read([FRIDAY]), "folder", "lots") == [
        (None, 3),
        ("a", 9),
        ("b", 2),
        ("c", 7),
    ]


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_spark = SimpleNamespace(
        sparkContext=spark_context,
        conf={"spark.checkpoint.dir": "hdfs://store/shared/"},
    )
    assert scratch_folder(cluster_spark, "step").startswith(
        "hdfs://store/shared/daybook/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}), "step")


def test_scratch_cleanup_removes_only_folders_created_inside_context(spark, warehouse):
    existing_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_removed_afterwards(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
    assert warehouse.folders.exists(existing_file) and not warehouse.folders.exists(
        scoped_file
    )
