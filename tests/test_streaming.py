"""Streaming queries must produce the same tables regardless of input order, micro-batching or restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from daybook.catalog import QUERIES
from daybook.plans.loads.client_files import CLOSEOUTS
from daybook.sinks.rejects import rejected_files_table
from daybook.sources.landing import read_drop_folders
from daybook.sources.tables import TableFolder
from daybook.streaming import balances, batches, deliveries, fills, queries, quotes
from tests.support.builders import FRIDAY, MONDAY, table
from tests.support.odd_tables import PARTS_PER_TABLE
from tests.support.plain_jobs import HEADERS
from tests.support.results import assert_same_rows, expected_rows, collect_sorted_rows

STREAMED_TABLES = (
    "landed_files",
    "fills",
    "broker_trades",
    "market_quotes",
    "cash_balances",
)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_incremental_results_are_correct_after_restarts_and_batch_replay(
    spark, odd_data, tmp_path, monkeypatch, name
):
    failing_batch_ids = {1}

    def start_and_fail_once(stream, warehouse, stream_name, apply, every):
        def apply_and_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.remove(batch_id)
                raise InterruptedError("stopped before the batch was committed")

        return batches.start(stream, warehouse, stream_name, apply_and_fail, every)

    for module in (balances, deliveries, fills, quotes):
        monkeypatch.setattr(module, "start", start_and_fail_once)
    monkeypatch.setattr(
        queries, "scratch_folder", lambda *_: str(tmp_path / "warehouse")
    )

    data_dir = tmp_path / "data"
    shutil.copytree(
        odd_data,
        data_dir,
        ignore=lambda folder, names: (
            names if Path(folder).stem in STREAMED_TABLES else []
        ),
    )
    for part in range(PARTS_PER_TABLE):
        for table_name in STREAMED_TABLES:
            shutil.copy(
                odd_data / f"{table_name}.parquet" / f"part-{part}.parquet",
                data_dir / f"{table_name}.parquet",
            )
        if part in failing_batch_ids:
            with pytest.raises(
                StreamingQueryException, match="stopped before the batch"
            ):
                QUERIES[name](spark, str(data_dir))
        else:
            result = QUERIES[name](spark, str(data_dir))
    assert_same_rows(result, expected_rows(name, odd_data))


def test_balance_upserts_leave_other_partitions_untouched_and_quarantine_incomplete_rows(
    spark, warehouse, tmp_path
):
    def run_batch(*rows):
        table(spark, "cash_balances", *rows).write.mode("append").parquet(
            str(tmp_path / "cash_balances.parquet")
        )
        balances_stream = TableFolder(spark, str(tmp_path)).stream("cash_balances")
        balances.maintain_balances(balances_stream, warehouse).awaitTermination()
        return sorted(Path(warehouse[balances.BALANCES].path).glob(f"*={FRIDAY}/*"))

    files_before = run_batch({"amount": 1}, {"amount": 2, "balance_date": MONDAY})
    files_after = run_batch(
        {"balance_id": 3, "amount": 3, "balance_date": MONDAY}, {"balance_id": 4}
    )
    assert files_before and files_after == files_before
    assert collect_sorted_rows(
        warehouse[balances.BALANCES].read(), "amount", "version_count"
    ) == [(1, 1), (3, 2)]
    assert collect_sorted_rows(
        warehouse[balances.QUARANTINED_BALANCES].read(), "balance_id"
    ) == [(4,)]


def test_batch_writes_only_changed_positions_and_compaction_merges_them(
    spark, warehouse, tmp_path
):
    positions_table = warehouse[fills.NET_POSITIONS]
    base_fill_df = table(spark, "fills", {})

    def run_batch(id_offset, count):
        batch_df = base_fill_df.withColumn(
            "security_code",
            F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(count))),
        )
        batch_df = batch_df.withColumn("fill_id", batch_df.security_code + id_offset)
        batch_df.write.parquet(str(tmp_path / "fills.parquet"), "append")
        fills_stream = TableFolder(spark, str(tmp_path)).stream("fills")
        fills.maintain_net_positions(
            fills_stream, table(spark, "security_master"), warehouse
        ).awaitTermination()
        return set(Path(positions_table.path).rglob("*.parquet"))

    files_before = run_batch(0, 20_000)
    files_after = run_batch(20_000, 100)
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 100
    )
    for stored_row_count in (20_100, 20_000):
        assert collect_sorted_rows(
            positions_table.read().groupBy("net_lots").count()
        ) == [(1, 19_900), (2, 100)]
        assert spark.read.parquet(positions_table.path).count() == stored_row_count
        positions_table.compact()


def test_rejected_correction_in_drop_folder_clears_its_date(spark, warehouse, tmp_path):
    def ingest_file(delivery, name, content):
        folder = tmp_path / "drop" / "larch" / "L1" / delivery
        folder.mkdir(parents=True)
        (folder / name).write_text(content)
        landed_stream = read_drop_folders(spark, str(tmp_path / "drop"), streaming=True)
        deliveries.restate_late_deliveries(landed_stream, warehouse).awaitTermination()
        return collect_sorted_rows(warehouse[CLOSEOUTS].read(), "business_date")

    content = HEADERS["larch_closeouts"] + "\nA\n"
    assert ingest_file("1", "A_20240304_PS.CSV", content) == [(MONDAY,)]
    assert ingest_file("2", "A_20240301_PS.CSV", content) == [(FRIDAY,), (MONDAY,)]
    assert ingest_file("3", "A_20240301_PS.CSV", "CLIENT CODE\nA\n") == [(MONDAY,)]
    assert collect_sorted_rows(
        warehouse[rejected_files_table("restate_late_deliveries")].read(), "reason"
    ) == [("missing_column",)]


def test_supports_partitioned_input_table(spark, odd_data, tmp_path):
    landed_df = TableFolder(spark, str(odd_data))["landed_files"]
    landed_df.write.partitionBy("source_name").parquet(
        str(tmp_path / "landed_files.parquet")
    )
    for name in ("stream_first_attachments", "quarantine_unreadable_files"):
        assert_same_rows(
            QUERIES[name](spark, str(tmp_path)), expected_rows(name, odd_data)
        )
