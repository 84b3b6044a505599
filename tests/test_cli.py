"""Tests for the command-line interface."""

import pytest
from pyspark.sql.functions import expr

from mainsight.cli import QUERIES, ROUTINES, STREAMS, main
from mainsight.operators.ingest import extract_facts, raw_readings
from tests.builders import collect_column, write_table
from tests.networks import make_dirty_networks


def test_list_describes_all_queries_routines_and_streams(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in lines if len(line) == 2} == {
        *QUERIES,
        *ROUTINES,
        *STREAMS,
    }


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "weather", "--input", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_writes_result_to_output_directory(spark, odd, tmp_path):
    main(
        [
            "query",
            "fit_grid",
            "--input",
            odd.location,
            "--output",
            str(tmp_path / "grid"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "grid"))
    assert output_df.count() == QUERIES["fit_grid"](spark, odd.location).count()


def test_refresh_respects_start_date_and_last_stage(spark, odd, tmp_path):
    path_args = ["--input", odd.location, "--output", str(tmp_path)]
    main(["refresh", *path_args, "--until", "prepare", "--start", "2022-07-08"])

    readings_df = spark.read.parquet(str(tmp_path / "raw_readings"))
    assert [
        str(day) for (day,) in readings_df.select("ts_day").distinct().collect()
    ] == ["2022-07-05"]
    assert not (tmp_path / "quality_codes").exists()


def test_refresh_from_catalog_respects_end_date_pressure_limits_and_model_period(
    spark, odd, store
):
    spark.sql("CREATE NAMESPACE waterworks")
    for name in ("signals", "signal_config", "areas", "stations", "pressure_points"):
        odd.table(name).write.saveAsTable(f"waterworks.{name}")
    odd.facts.write.saveAsTable("waterworks.booked_facts")
    main(
        [
            *(
                "refresh",
                "--catalog",
                "--input",
                "waterworks",
                "--output",
                store.folder,
            ),
            *(
                "--table",
                "measurements",
                "waterworks.booked_facts",
                "--end",
                "2022-07-02",
            ),
            *(
                "--pressure-limits",
                "300",
                "400",
                "--model-period",
                "2022-07-02",
                "2022-07-02T01:00",
            ),
        ]
    )

    assert store.read("raw_readings").agg(expr("day(max(ts))")).first()[0] == 2
    valid_df = store.read("quality_codes").where("signal_name = 'pump' AND code = 1")
    assert (
        300
        <= min(collect_column(valid_df, "reading"))
        <= max(collect_column(valid_df, "reading"))
        <= 400
    )
    assert {ts.minute for ts in collect_column(store.read("predictions"), "ts")} == {
        15,
        30,
        45,
    }


def test_stream_processes_available_data_and_stops(odd, store, tmp_path):
    write_table(
        tmp_path / "landing" / "0.parquet",
        "measurements",
        make_dirty_networks()["measurements"],
    )
    path_args = ["--input", odd.location, "--output", store.folder]
    main(
        ["stream", "sensor_status", *path_args, "--landing", str(tmp_path / "landing")]
    )
    assert not STREAMS["sensor_status"](odd, store).result().isEmpty()
