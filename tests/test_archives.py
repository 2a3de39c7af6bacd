"""Test the ZIP archive jobs against a pandas reference implementation."""

import io
import re
import zipfile
from collections import defaultdict
from typing import NamedTuple

import pandas as pd
import pytest

from panelspark.plans.dashboard.refresh import weekly_download_run
from panelspark.plans.food.archives import (
    AGREED_HEADER,
    ARCHIVE_LEDGER,
    ARCHIVE_LINES,
    food_archive_ingest,
    food_archive_manifest,
    food_release_diff,
    food_schema_drift,
    food_schema_inference,
    ingest_archives,
)
from panelspark.plans.food.panel import food_archive_panel, food_download_load
from panelspark.session import overridden
from panelspark.sinks.tables import Table
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing
from tests.messy import COUNTRIES, generate_messy_tables
from tests.stops import stopped_at
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    make_timestamp,
    append_to_landing,
    read_landed,
    write_landing,
    make_zip,
)

REQUIRED_HEADERS = ["Area", "Item", "Year", "Value"]


class Download(NamedTuple):
    number: int
    file_name: str
    status: str
    members: int | None = None
    member: str | None = None
    table: pd.DataFrame | None = None

    def lines(self) -> list[tuple]:
        return [
            tuple(field or None for field in line)
            for line in self.table[REQUIRED_HEADERS].itertuples(index=False)
        ]


def open_download(
    archive_id: int, file_name: str, _, content: bytes | None
) -> Download:
    if not zipfile.is_zipfile(io.BytesIO(content or b"")):
        return Download(archive_id, file_name, "unreadable")
    archive = zipfile.ZipFile(io.BytesIO(content))
    member_names = archive.namelist()
    csv_member = next((name for name in member_names if name[-4:] == ".csv"), None)
    if csv_member is None:
        return Download(archive_id, file_name, "no_csv", len(member_names))
    text = archive.read(csv_member).decode("latin-1")
    table = (
        pd.read_csv(io.StringIO(text), dtype=str, na_filter=False)
        if text
        else pd.DataFrame()
    )
    status = "ok" if set(REQUIRED_HEADERS) <= set(table) else "missing_columns"
    return Download(archive_id, file_name, status, len(member_names), csv_member, table)


def read_downloads(landing_dir: str) -> list[Download]:
    return sorted(
        (open_download(*row) for row in read_landed(landing_dir, "food_archives")),
        key=lambda download: download.number,
    )


def read_all_lines(landing_dir: str) -> list[tuple]:
    valid_downloads = [
        download for download in read_downloads(landing_dir) if download.status == "ok"
    ]
    return [
        (download.number, line_number, *line)
        for download in valid_downloads
        for line_number, line in enumerate(download.lines(), start=1)
    ]


def group_valid_downloads_by_file(landing_dir: str) -> dict[str, list[Download]]:
    downloads_by_file = defaultdict(list)
    for download in read_downloads(landing_dir):
        if download.status == "ok":
            downloads_by_file[download.file_name].append(download)
    return downloads_by_file


def test_manifest(spark, folder):
    expected = [
        (
            download.number,
            download.status,
            download.members,
            download.member,
            None if download.table is None else len(download.table),
        )
        for download in read_downloads(folder)
    ]
    assert_same_rows(food_archive_manifest(spark, folder), expected)


def test_ingest_loads_valid_archives_and_quarantines_invalid(
    spark, folder, warehouse_dir
):
    assert_same_rows(
        food_archive_ingest(spark, folder, warehouse_dir), read_all_lines(folder)
    )
    invalid_archives = [
        (download.number, download.status)
        for download in read_downloads(folder)
        if download.status != "ok"
    ]
    assert_same_rows(
        Warehouse(spark, warehouse_dir).table("food_archive_quarantine").read(),
        invalid_archives,
    )


@pytest.mark.parametrize(
    ("table", "commits"), [(ARCHIVE_LEDGER, 0), (ARCHIVE_LINES, 1), (ARCHIVE_LEDGER, 1)]
)
def test_ingest_resumes_after_failure_and_skips_duplicate_archives(
    spark, messy_dir, warehouse_dir, table, commits
):
    with stopped_at(table, commits):
        food_archive_ingest(spark, messy_dir, warehouse_dir)
    archives_df = Landing(spark, messy_dir).read("food_archives")
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_archives(
        archives_df.union(archives_df).where("archive_id % 2 = 0"), warehouse
    )
    assert_same_rows(
        food_archive_ingest(spark, messy_dir, warehouse_dir), read_all_lines(messy_dir)
    )
    assert_same_rows(
        warehouse.table(ARCHIVE_LEDGER).read(),
        [download[:3] for download in read_downloads(messy_dir)],
    )


def test_ingest_preserves_all_rows_when_member_exceeds_batch_size(spark, tmp_path):
    values = [*range(1, 25_001), "x" * 200_000]
    text = "Area,Item,Year,Value\n" + "\n".join(f"a,b,2020,{value}" for value in values)
    append_to_landing(
        tmp_path,
        "food_archives",
        [(1, "big.zip", make_timestamp(0), make_zip({"big.csv": text}))],
    )
    assert_same_rows(
        food_archive_ingest(spark, str(tmp_path)), read_all_lines(str(tmp_path))
    )


def test_schema_drift(spark, folder):
    expected = []
    for download in read_downloads(folder):
        if (
            download.table is not None
            and (header := list(download.table)) != AGREED_HEADER
        ):
            added = "|".join(name for name in header if name not in AGREED_HEADER)
            missing = "|".join(name for name in AGREED_HEADER if name not in header)
            positions = [
                AGREED_HEADER.index(name) for name in header if name in AGREED_HEADER
            ]
            expected.append(
                (
                    download.number,
                    added,
                    missing,
                    positions != sorted(positions),
                    download.status != "ok",
                )
            )
    assert_same_rows(food_schema_drift(spark, folder), expected)


def test_schema_inference(spark, folder):
    def is_number(text: str) -> bool:
        is_decimal = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return bool(is_decimal) and abs(float(text)) < float("inf")

    expected = []
    for download in read_downloads(folder):
        for position, name in enumerate(
            [] if download.table is None else download.table, start=1
        ):
            non_empty_values = [text for text in download.table[name] if text]
            non_numeric_count = sum(not is_number(text) for text in non_empty_values)
            all_integers = all(
                re.fullmatch(r" *[+-]?\d{1,18} *", text) for text in non_empty_values
            )
            data_type = (
                "void"
                if not non_empty_values
                else (
                    "string"
                    if non_numeric_count
                    else "bigint" if all_integers else "double"
                )
            )
            expected.append(
                (
                    download.number,
                    position,
                    name,
                    data_type,
                    len(non_empty_values),
                    non_numeric_count,
                )
            )
    assert_same_rows(food_schema_inference(spark, folder), expected)


def test_release_diff(spark, folder):
    expected = []
    for file_name, valid_downloads in group_valid_downloads_by_file(folder).items():
        if len(valid_downloads) > 1:
            old, new = (
                {line[:3]: line[3] for line in reversed(download.lines()) if all(line)}
                for download in valid_downloads[-2:]
            )
            for key in {key for key, _ in old.items() ^ new.items()}:
                change_type = (
                    "added"
                    if key not in old
                    else "removed" if key not in new else "revised"
                )
                expected.append(
                    (file_name, *key, change_type, old.get(key), new.get(key))
                )
    assert expected
    assert_same_rows(food_release_diff(spark, folder), expected)


def current_food_rows(landing_dir: str) -> list[tuple]:
    latest_downloads = sorted(
        (
            downloads[-1]
            for downloads in group_valid_downloads_by_file(landing_dir).values()
        ),
        key=lambda download: download.number,
    )
    lines = [line for download in latest_downloads for line in download.lines()]
    return [
        (row_id, area, item, None, year, None, value)
        for row_id, (area, item, year, value) in enumerate(lines)
    ]


def test_archive_panel_matches_panel_from_extracted_rows(spark, folder, tmp_path):
    extracted_dir = write_landing(
        tmp_path,
        food_rows=current_food_rows(folder),
        countries=read_landed(folder, "countries"),
    )
    assert_matches_statement(
        food_archive_panel(spark, folder), extracted_dir, "food_panel_load"
    )


@pytest.mark.parametrize("load", [food_archive_panel, food_download_load])
def test_corrupt_download_leaves_food_table_unchanged(
    spark, messy_dir, tmp_path, warehouse, load
):
    original_rows = load(spark, messy_dir, warehouse.root).collect()
    corrupt_dir = write_landing(
        tmp_path,
        countries=COUNTRIES,
        food_archives=[(500, "file0.zip", make_timestamp(9), b"<html>")],
    )
    assert (
        original_rows
        and load(spark, corrupt_dir, warehouse.root).collect() == original_rows
    )
    assert warehouse.last_report("food_panel")["action"] == "kept"


def test_incremental_downloads_update_master_view(
    spark, messy_dir, tmp_path, warehouse
):
    tables = generate_messy_tables()
    archives, actions = tables["food_archives"], []
    for run, batch in enumerate(
        [archives[2::3], archives[1::3], archives[::3] + archives[:2], archives[:3]]
    ):
        landing_dir = write_landing(
            tmp_path / f"run{run}", **tables | {"food_archives": batch}
        )
        view_df = weekly_download_run(spark, landing_dir, warehouse.root)
        actions.append(warehouse.last_report("refresh/food_panel")["action"])
    assert actions == ["replaced", "replaced", "replaced", "kept"]
    extracted_dir = write_landing(
        tmp_path / "unpacked", **tables | {"food_rows": current_food_rows(messy_dir)}
    )
    assert_matches_statement(view_df, extracted_dir, "master_view")


def test_streamed_member_preserves_ragged_and_oversized_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("panelspark.sources.archives._SMALL_MEMBER_BYTES", 0)
    lines = [
        *[f"é,b,2020,{value}" for value in range(100_000)],
        "short,b",
        f"a,b,2020,{'x' * 3_000_000},surplus",
    ]
    content = make_zip({"big.csv": "\nArea,Item,Year,Value\n" + "\n".join(lines)})
    append_to_landing(
        tmp_path, "food_archives", [(1, "big.zip", make_timestamp(0), content)]
    )
    expected = [
        (1, line_number, *[*line.split(","), None, None][:4])
        for line_number, line in enumerate(lines, start=1)
    ]
    assert_same_rows(food_archive_ingest(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("broadcast_ids", [1000, 0])
def test_large_inputs_are_extracted_without_shuffling_zip_bytes(
    spark, messy_dir, monkeypatch, broadcast_ids
):
    monkeypatch.setattr("panelspark.sources.landing._ROW_GROUP_BYTES", 0)
    monkeypatch.setattr("panelspark.sources.archives.MAX_BROADCAST_IDS", broadcast_ids)
    original_write, captured_dfs = Table._write, []
    monkeypatch.setattr(
        Table,
        "_write",
        lambda table, df: captured_dfs.append(df) or original_write(table, df),
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        assert_same_rows(
            food_archive_ingest(spark, messy_dir), read_all_lines(messy_dir)
        )
        captured_dfs += [
            food_archive_panel(spark, messy_dir),
            food_release_diff(spark, messy_dir),
        ]
        plan_nodes = [df._jdf.queryExecution().executedPlan() for df in captured_dfs]
    zip_bytes_operators = set()
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if "zip_bytes" in node.output().toString():
            zip_bytes_operators.add(node.nodeName().split()[0])
    assert "Scan" in zip_bytes_operators and not [
        name
        for name in zip_bytes_operators
        if re.search("Exchange|Sort|Aggregate", name)
    ]
