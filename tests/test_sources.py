import io
import os
import zipfile
from decimal import Decimal
from random import Random

import pytest
from daybook.periods import Period
from daybook.plans.deliveries.quality import find_unreadable_files
from daybook.sources.containers import extract_archives
from daybook.sources.csv_files import inspect_csv, read_fields
from daybook.sources.database import read_table
from daybook.sources.deliveries import get_all_deliveries
from daybook.sources.feeds import CEDAR_FEEDS, CEDAR_BALANCES, LARCH_CLOSEOUTS
from daybook.sources.inference import read_with_inferred_schema
from daybook.sources.landing import read_drop_folders
from tests.support.builders import FRIDAY, utc_datetime, make_landed_file, table
from tests.support.results import get_query_plan, collect_sorted_rows


def test_drop_folders_are_read_as_landed_files(spark, tmp_path):
    name = "Openpositions_01032024 - Åb 100%+.csv"
    for delivery, hour in (("first", 4), ("second", 5)):
        path = tmp_path / "hazel" / "H 1" / delivery / name
        path.parent.mkdir(parents=True)
        path.write_text(delivery)
        os.utime(path, (0, utc_datetime(f"2024-03-02 0{hour}:00").timestamp()))
    landed_df = read_drop_folders(spark, str(tmp_path))
    assert landed_df.dtypes == table(spark, "landed_files").dtypes
    assert landed_df.select("file_id").distinct().count() == 2
    assert collect_sorted_rows(landed_df.drop("file_id")) == [
        ("hazel", "H 1", name, utc_datetime("2024-03-02 04:00"), b"first"),
        ("hazel", "H 1", name, utc_datetime("2024-03-02 05:00"), b"second"),
    ]
    assert "content" not in get_query_plan(landed_df.select("file_name"))


def test_windows_1252_decodes_valid_bytes_and_rejects_undefined_bytes(spark):
    files = [
        make_landed_file(
            "cedar", "MNYF1_20240301.csv", bytes([72, 10, byte]), file_id=byte
        )
        for byte in range(128, 256)
    ]
    inspected_df = inspect_csv(
        get_all_deliveries(table(spark, "landed_files", *files), [CEDAR_BALANCES]),
        CEDAR_FEEDS,
    )
    invalid_bytes = [0x81, 0x8D, 0x8F, 0x90, 0x9D]
    assert collect_sorted_rows(
        inspected_df.where("reason = 'bad_encoding'"), "file_id"
    ) == list(zip(invalid_bytes))
    expected = [
        (byte, [bytes([byte]).decode("cp1252")])
        for byte in range(128, 256)
        if byte not in invalid_bytes
    ]
    assert (
        collect_sorted_rows(read_fields(inspected_df), "file_id", "fields") == expected
    )


def test_schema_inference_widens_types_across_files(spark):
    first_file = make_landed_file(
        "larch", "A_20240301_PS.CSV", "LOT,P&L.,Code,lot\n1,2,07,\n"
    )
    second_file = make_landed_file(
        "larch", "B_20240301_PS.CSV", 'P&L.,LOT,Code,Code\n"1,000.5",NA,x,y\n'
    )
    files_df = inspect_csv(
        get_all_deliveries(
            table(spark, "landed_files", first_file, second_file), [LARCH_CLOSEOUTS]
        )
    )
    records_df = read_with_inferred_schema(files_df, ["LOT", "P&L.", "Code", "lot"])
    assert records_df.dtypes[:4] == [
        ("lot", "bigint"),
        ("p_l", "decimal(18,6)"),
        ("code", "string"),
        ("lot_", "string"),
    ]
    assert collect_sorted_rows(records_df) == [
        (None, Decimal("1000.5"), "x", None, [("Code#4", "y")]),
        (1, 2, "07", None, []),
    ]


def test_schema_inference_preserves_string_codes_and_all_extra_columns(spark):
    extra_columns = [f"c{n}" for n in range(1001)]
    valid_file = make_landed_file(
        "larch",
        "A_20240301_PS.CSV",
        'Code,List,Price\n007,"1,2",0.5\n07,3,0\n7,4,"-12,345"\n',
    )
    wide_file = make_landed_file(
        "larch", "B_20240301_PS.CSV", "\n".join([",".join(extra_columns)] * 2)
    )
    files_df = inspect_csv(
        get_all_deliveries(
            table(spark, "landed_files", valid_file, wide_file), [LARCH_CLOSEOUTS]
        )
    )
    assert collect_sorted_rows(
        read_with_inferred_schema(files_df, ["Code", "List", "Price"])
    ) == [
        (None, None, None, list(zip(extra_columns, extra_columns, strict=True))),
        ("007", "1,2", 0.5, []),
        ("07", "3", 0, []),
        ("7", "4", -12345, []),
    ]


def test_archive_over_2gb_is_fully_extracted_unless_a_member_is_corrupt(spark):
    member_size, zip_buffer = 20_000_000, io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for n in range(110):
            archive.writestr(f"{n}.csv", bytes(member_size))
        archive.writestr("last.csv", "the end", zipfile.ZIP_STORED)
    # The second file is deliberately corrupted for the test.
    payloads = zip_buffer.getvalue(), zip_buffer.getvalue().replace(
        b"the end", b"the eNd"
    )
    landed_df = table(
        spark,
        "landed_files",
        *(
            make_landed_file("hazel", "TradeFile_010324.zip", payload)
            for payload in payloads
        ),
    )
    members_df = extract_archives(landed_df, None).selectExpr(
        "file_id", "member_no", "length(content) AS size", "reason"
    )
    valid_members = [
        *((1, n + 1, member_size, None) for n in range(110)),
        (1, 111, 7, None),
    ]
    assert collect_sorted_rows(members_df) == [
        *valid_members,
        (2, None, None, "bad_container"),
    ]
    assert collect_sorted_rows(
        find_unreadable_files(landed_df, None).select("file_id")
    ) == [(2,)]


def test_empty_and_hidden_files_are_listed_once(spark, tmp_path):
    files = {
        "1/A.CSV": "a",
        "2/A.CSV": "",
        "2/_B.CSV": "b",
        "2/.C.gz": "c",
        "2/_d=1": "d",
        "2/e._COPYING_": "e",
    }
    for name, content in files.items():
        path = tmp_path / "larch" / "L 1" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    landed_df = read_drop_folders(spark, str(tmp_path))
    expected = [
        ("larch", "L 1", name[2:], content.encode())
        for name, content in list(files.items())[:-1]
    ]
    assert collect_sorted_rows(
        landed_df, "source_name", "folder", "file_name", "payload"
    ) == sorted(expected)


def test_daily_run_does_not_read_files_from_other_dates_or_sources(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.sources.binaryFile.maxLength", 5)
    files = {
        "larch/A_20240301_PS.CSV": "short",
        "larch/A_20240304_PS.CSV": "too long",
        "other/20240301": "too long",
    }
    for name, content in files.items():
        path = tmp_path / name.replace("/", "/folder/delivery/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
    deliveries_df = get_all_deliveries(
        read_drop_folders(spark, str(tmp_path)),
        [LARCH_CLOSEOUTS],
        Period(FRIDAY, FRIDAY),
    )
    assert collect_sorted_rows(deliveries_df, "payload") == [(b"short",)]
