"""Tests for the command-line interface."""

import pytest

from weatherwork.catalog import all_queries
from weatherwork.cli import build_parser, main


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    for name, query in all_queries().items():
        assert name in stdout and query.purpose in stdout


def test_job_parameters_become_arguments_and_options():
    args = build_parser().parse_args(["climate-regions", "a", "b", "c", "--k", "7"])
    assert (args.observations, args.stations, args.output) == ("a", "b", "c")
    assert (args.k, args.list_members) == (7, False)


def test_show_prints_loaded_table(spark, text_file, out, capsys):
    main(
        [
            "load-zip-codes",
            text_file("zips.csv", "header", "00001,1,2,Alpha,MN,Lake"),
            out.path,
        ]
    )
    main(["show", f"{out.path}/zip_codes"])
    assert "Alpha" in capsys.readouterr().out


def test_rerun_leaves_one_unused_directory(spark, text_file, out, capsys):
    for _ in range(2):
        main(["load-zip-codes", text_file("zips.csv", "header"), out.path])
    main(["unused", f"{out.path}/zip_codes"])
    assert capsys.readouterr().out.count(f"{out.path}/zip_codes/") == 1


@pytest.mark.parametrize(
    ("command", "inputs", "written"),
    [
        ("stream-records", ["observations"], "alerts"),
        ("stream-weeks", ["observations", "stations"], "weeks"),
        ("stream-rates", ["labor_data", "labor_series"], "board"),
    ],
)
def test_streams_process_available_data_and_stop(
    spark, data_root, out, command, inputs, written
):
    main(
        [
            command,
            *(str(data_root / "sf0.001" / f"{name}.parquet") for name in inputs),
            out.path,
        ]
    )
    assert not out.read(written).isEmpty()
    assert not spark.streams.active


def test_query_writes_output_table(spark, data_root, out):
    data_dir = str(data_root / "sf0.001")
    main(
        [
            "query",
            "high_temperature_histogram",
            data_dir,
            "--output",
            f"{out.path}/bins",
        ]
    )
    assert out.read("bins").count() == 127


def test_sql_queries_tables_in_data_directory(spark, stored, tmp_path, capsys):
    stored("labor_areas", [("CN1", "Lake County")])
    main(["sql", str(tmp_path), "SELECT upper(text) FROM labor_areas"])
    assert "LAKE COUNTY" in capsys.readouterr().out


def test_unknown_query_exits_with_error(spark):
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nothing", "folder"])
