"""End-to-end CLI tests, from downloaded files to the master view. All files are synthetic, including malformed ones."""

import json
import os
from pathlib import Path

import pytest

from panelspark.cli import main
from panelspark.domain import UNDERNOURISHMENT_ITEM
from panelspark.jobs import JOBS
from panelspark.session import overridden
from panelspark.sources.downloads import land_food_csv, land_food_zips
from panelspark.sources.landing import Landing
from tests.support import make_zip


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("panelspark.cli.build_session", lambda master: spark)


@pytest.mark.parametrize("food", ["csv", "zip"])
def test_builds_master_view_from_downloads(spark, tmp_path, food):
    records = [
        {
            "series": "SI.POV.DDAY",
            "economy": economy,
            "time": label,
            "value": value,
            "aggregate": False,
        }
        for economy, label, value in [
            ("PER", "YR2019", 4.4),
            ("PER", "YR2020", None),
            ("LCN", "YR2020", 3.9),
        ]
    ]
    response = {
        "data": [
            {
                "location_code": "PER",
                "mpi": 0.0293,
                "reference_period_start": "2019-01-01T00:00:00",
            }
        ]
    }
    (tmp_path / "answers").mkdir()
    (tmp_path / "answers" / "PER.json").write_text(json.dumps(response, indent=2))
    (tmp_path / "answers" / "BEN.json").write_text('{"data": [')
    (tmp_path / "macro.jsonl").write_text("\n".join(map(json.dumps, records)))
    (tmp_path / "food.csv").write_text(
        f"Area Code,Year,Item,Area,Value\n170,2018-2020,{UNDERNOURISHMENT_ITEM},Peru,8.7\n"
    )
    (tmp_path / "food.zip").write_bytes(
        make_zip({"food.csv": (tmp_path / "food.csv").read_text()})
    )

    path_args = ["--landing", str(tmp_path / "landing")]
    for kind, name in [
        ("macro-json", "macro.jsonl"),
        (f"food-{food}", f"food.{food}"),
        ("poverty-json", "answers"),
    ]:
        main(["land", kind, str(tmp_path / name), *path_args])
    path_args += ["--warehouse", str(tmp_path / "warehouse")]
    main(["run", "warehouse_refresh", *path_args])
    main(["run", "master_view", *path_args, "--output", str(tmp_path / "view")])

    row = spark.read.parquet(str(tmp_path / "view")).filter("year = 2020").first()
    assert (row.country_name, row.poverty_ratio, row.poverty_data_year) == (
        "Peru",
        0.044,
        2019,
    )
    assert (row.regional_poverty_avg, row.fao_undernourishment_pct, row.mpi_score) == (
        0.039,
        0.087,
        0.029,
    )


@pytest.mark.usefixtures("tiny_tasks")
def test_preserves_csv_line_order_across_tasks_files_and_calls(spark, tmp_path):
    landing = Landing(spark, str(tmp_path / "landing"))
    for name, numbers in [
        ("a", range(300)),
        ("b", range(300, 2000)),
        ("later", range(2000, 2010)),
    ]:
        lines = "".join(f'"Côte, ""Nord""",x,2020,{number}\r\n' for number in numbers)
        (tmp_path / f"{name}.csv").write_bytes(
            f"Area,Item,Year,Value\r\n{lines}".encode("latin-1")
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        land_food_csv(landing, f"{tmp_path}/?.csv", has_quoted_line_breaks=False)
    land_food_csv(landing, f"{tmp_path}/later.csv")
    rows = landing.read("food_rows").sort("line_no").collect()
    assert [int(row.value_text) for row in rows] == list(range(2010))
    assert len({row.line_no for row in rows}) == 2010 and {
        row.area for row in rows
    } == {'Côte, "Nord"'}


def test_assigns_archive_ids_in_download_order(spark, tmp_path):
    contents = {"b": make_zip({"old.csv": ""}), "a": make_zip({"new.csv": ""})}
    for mtime, (folder, content) in enumerate(contents.items(), start=1_700_000_000):
        (tmp_path / "zips" / folder).mkdir(parents=True)
        (tmp_path / "zips" / folder / "bulk.zip").write_bytes(content)
        os.utime(tmp_path / "zips" / folder / "bulk.zip", (mtime, mtime))
    landing = Landing(spark, str(tmp_path / "landing"))
    land_food_zips(landing, str(tmp_path / "zips"))
    rows = (
        landing.read("food_archives")
        .select("archive_id", "file_name", "zip_bytes")
        .collect()
    )
    assert sorted(rows) == [
        (1, "bulk.zip", contents["b"]),
        (2, "bulk.zip", contents["a"]),
    ]


def test_cli_and_readme_list_every_job(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert (
        listed_jobs.keys()
        == JOBS.keys()
        == {name for name in JOBS if f"| `{name}` |" in readme}
    )


def test_superseded_lists_only_inactive_folders(spark, warehouse, capsys):
    assert warehouse.superseded_folders() == []
    overwrite_table = warehouse.table("replaced")
    append_table = warehouse.table("growing")
    written_folders = []
    for row_count in (1, 2):
        overwrite_table.replace(spark.range(row_count))
        append_table.append(spark.range(row_count))
        warehouse.export("extract", spark.range(row_count))
        written_folders += overwrite_table.folders()
    main(["superseded", "--warehouse", warehouse.root])
    export_path, table_path = capsys.readouterr().out.splitlines()
    assert table_path == written_folders[0]
    assert (
        export_path.startswith(warehouse.path("exports/extract/"))
        and spark.read.parquet(export_path).count() == 1
    )


@pytest.mark.parametrize("option", ["no_such_option=1", "strict=maybe"])
def test_rejects_invalid_option_before_job_starts(option):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "macro_panel_load", "--landing", "unused", "--set", option])
