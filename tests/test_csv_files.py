"""Tests for CSV import and export using files on disk. All accounts and passwords are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from tablewright.sources import csv_import
from tablewright.sources.csv_export import read_sheet, write_sheet
from tablewright.sources.line_archive import restore_files
from tablewright.sources.sheets import Sheet
from tablewright.sources.warehouse import Warehouse
from tests.support import (
    LARGE_DATA_SETTINGS,
    collect_counter,
    create_df,
    collect_dict,
    create_session,
)

HEADERS = {"name": "Full name", "code": "Door-code"}
GUESTS = Sheet("guests", HEADERS)


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "my exports").mkdir()
    return tmp_path / "my exports"


def import_and_read_sheet(exports_dir, warehouse, sheet=GUESTS) -> dict:
    csv_import.import_sheet(str(exports_dir), sheet, warehouse)
    return collect_dict(warehouse.read(sheet.table), "src_row", "name", "code")


def problems(warehouse) -> Counter:
    return collect_counter(
        warehouse.read("stg_guests_problems"), "file_name", "line_no", "reason", "line"
    )


def test_parses_each_file_using_its_own_header(exports, warehouse):
    (exports / "guests_1.csv").write_bytes(
        '\ufeffFull name;Door-code\r\n"A; ""Z""";1\r\n  \r\nodd\r\n B ;""'.encode()
    )
    (exports / "guests_2.csv").write_bytes(b"Note, Door code, Full name\nx,3,C;D\n")
    (exports / "guests_3.csv").write_bytes(b"Full name\nE\n")
    (exports / "guests_4.csv.gz").write_bytes(
        gzip.compress(b"Full name,Door-code\nF,4\n")
    )
    assert import_and_read_sheet(exports, warehouse) == {
        1: ('A; "Z"', "1"),
        2: (" B ", None),
        3: ("C;D", "3"),
        4: ("F", "4"),
    }
    assert problems(warehouse) == Counter(
        [
            ("guests_1.csv", 4, "ragged_line", "odd"),
            ("guests_3.csv", 1, "missing_header", None),
        ]
    )


def test_ragged_line_preserves_row_position_and_is_redacted(exports, warehouse):
    (exports / "guests_1.csv").write_text("Full name;Door-code\nA;1;1\nB;2\n")
    sheet = Sheet("guests", HEADERS, secret=("code",), positional=True)
    assert import_and_read_sheet(exports, warehouse, sheet) == {
        1: (None, None),
        2: ("B", "2"),
    }
    assert problems(warehouse) == Counter([("guests_1.csv", 2, "ragged_line", None)])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_preserves_row_order_across_input_splits(spark, exports, tmp_path, settings):
    session = create_session(
        spark, settings | {"spark.sql.files.maxPartitionBytes": "4096"}
    )
    lines = [
        "ragged" if line_no % 97 == 0 else f"guest {line_no};{line_no}"
        for line_no in range(2, 6000)
    ]
    (exports / "guests_1.csv").write_text("\n".join(["Full name;Door-code", *lines]))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    valid_rows = [tuple(line.split(";")) for line in lines if line != "ragged"]
    assert import_and_read_sheet(exports, warehouse) == dict(
        enumerate(valid_rows, start=1)
    )
    assert sorted(line_no for _, line_no, _, _ in problems(warehouse)) == list(
        range(97, 6000, 97)
    )


def test_reports_files_matching_no_sheet(exports, warehouse):
    (exports / "notes.txt").write_text("not an export")
    assert import_and_read_sheet(exports, warehouse) == {}
    delivery = csv_import.Delivery.in_folder(
        warehouse.spark, str(exports), [GUESTS], {"guests": "guests_*"}
    )
    assert collect_dict(delivery.stray_files(), "file_name", "reason") == {
        "notes.txt": "unknown_sheet"
    }


def test_missing_directory_raises_without_writing_staging_table(exports, warehouse):
    with pytest.raises(FileNotFoundError):
        import_and_read_sheet(exports / "missing", warehouse)
    assert not warehouse.exists(GUESTS.table)


@pytest.mark.parametrize("parts", [1, 12])
def test_restore_splits_large_file_evenly_and_preserves_line_numbers(
    spark, exports, warehouse, parts
):
    lines = [
        "ragged" if line_no % 211 == 0 else f"\ufeffguest;{line_no}"
        for line_no in range(2, 3_001)
    ]
    archive_rows = [
        (index**2, "guests_1.csv", line)
        for index, line in enumerate(["Full name;Door-code", *lines[:-1]])
    ]
    archive_rows.append((2**62, "guests_1.csv", lines[-1]))
    archive_df = create_df(
        spark, archive_rows[::-1], "line_id bigint, file_name string, line string"
    )
    restore_files(archive_df, f"{exports}/new", parts)
    line_counts = [
        len(part.read_text().splitlines()) for part in exports.rglob("*.txt")
    ]
    assert len(line_counts) == parts
    assert max(line_counts) < 1.5 * 3_000 / parts

    valid_rows = [tuple(line.split(";")) for line in lines if line != "ragged"]
    assert import_and_read_sheet(exports / "new", warehouse) == dict(
        enumerate(valid_rows, start=1)
    )
    ragged_line_numbers = range(211, 3_001, 211)
    assert problems(warehouse) == Counter(
        ("guests_1.csv", line_no, "ragged_line", "ragged")
        for line_no in ragged_line_numbers
    )


def test_export_round_trips_special_characters(spark, exports):
    texts = [
        " pad ",
        "a;b",
        '"',
        'x""y',
        "back\\",
        '\\"',
        "\xa0",
        "#",
        "\t",
        "a\nb",
        "a\r\nb",
        "end\r",
        "null",
        "\0",
    ]
    df = create_df(
        spark,
        [(text, text) for text in texts] + [("", "empty"), (None, "null")],
        "name string, code string",
    )
    write_sheet(df, GUESTS, str(exports / "guests_1.csv"))
    expected = Counter(
        [(text, text) for text in texts] + [(None, "empty"), (None, "null")]
    )
    assert (
        collect_counter(read_sheet(spark, GUESTS, str(exports / "guests_1.csv")))
        == expected
    )


def test_export_can_be_reimported(spark, exports, warehouse):
    rows = [(f' "guest"; {number}', str(number)) for number in range(30)]
    write_sheet(
        create_df(spark, rows, "name string, code string").repartition(3),
        GUESTS,
        str(exports / "guests_1.csv"),
    )
    assert Counter(import_and_read_sheet(exports, warehouse).values()) == Counter(rows)
