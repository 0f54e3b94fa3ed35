import pytest

from daybook.catalog import JOBS, QUERIES, STREAMS
from daybook.cli import main
from daybook.streaming.fills import NET_POSITIONS
from tests.support.results import assert_same_rows, expected_rows


@pytest.fixture
def places(sample_data, warehouse):
    return ["--data", str(sample_data / "sf0.001"), "--warehouse", warehouse.root]


def test_list_command_describes_all_jobs_streams_and_queries(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == [*JOBS, *STREAMS, *QUERIES]


def test_stream_command_processes_available_data_and_stops(
    places, warehouse, sample_data
):
    main(["stream", "maintain_net_positions", *places])
    expected = expected_rows("stream_net_positions", sample_data / "sf0.001")
    assert_same_rows(
        warehouse[NET_POSITIONS].read().select(*expected.column_names), expected
    )


def test_query_command_writes_parquet_output(spark, sample_data, tmp_path):
    main(
        [
            "query",
            "running_positions",
            "--data",
            str(sample_data / "sf0.001"),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(
        output_df, expected_rows("running_positions", sample_data / "sf0.001")
    )
