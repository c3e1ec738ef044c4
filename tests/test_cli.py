import pytest

from kerbflow import cli
from kerbflow.streaming.live_stations import daily_count_table
from tests.support import (
    write_landing_file,
    read_published_messages,
    collect_sorted_rows,
)


def run_cli(spark, *args):
    cli.execute(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_batch_job_accepts_paths_and_as_of_date(spark, sample_dir, tmp_path, capsys):
    source = f"{sample_dir}/bike_trips.parquet"
    path_args = "--source", source, "--destination", tmp_path
    run_cli(spark, "run_daily_trip_counts", *path_args, "--as-of", "2021-12-03")
    assert [text[2:12] for text in sorted(read_published_messages(tmp_path))] == [
        "2015-12-01",
        "2015-12-02",
    ]
    assert "2015-12-02" in capsys.readouterr().out


def test_query_accepts_parameters_and_writes_output(spark, sample_dir, tmp_path):
    output = str(tmp_path / "out")
    run_cli(
        spark,
        "peak_time_frames",
        "--data-dir",
        sample_dir,
        "--count",
        1,
        "--output",
        output,
    )
    assert collect_sorted_rows(
        spark.read.parquet(output).select("rank").distinct()
    ) == [(1,)]


def test_streaming_job_accepts_options_and_awaits_termination(spark, tmp_path):
    write_landing_file(
        tmp_path / "in",
        "a",
        '{"starttime": "2016-02-20T10:00:00", "start_station_name": "A"}',
    )
    path_args = "--source", tmp_path / "in", "--table", tmp_path / "t"
    options = "--checkpoint", tmp_path / "c", "--drain", "--partitions", 1
    run_cli(spark, "start_daily_station_counts", *path_args, *options)
    assert daily_count_table(str(tmp_path / "t")).read(spark).count() == 1


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    assert "start_borough_revenue" in parser.format_help()
    for name in cli.discover_commands():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0
            and f"usage: kerbflow {name}" in capsys.readouterr().out
        )


def test_prints_all_rows_unless_show_limit_is_set(spark, sample_dir, capsys):
    run_cli(spark, "weekday_hour_profile", "--data-dir", sample_dir)
    assert len(capsys.readouterr().out.splitlines()) == 1 + 7 * 24
    run_cli(spark, "weekday_hour_profile", "--data-dir", sample_dir, "--show", 3)
    assert "only showing top 3 rows" in capsys.readouterr().out
