"""Tests for the CLI, run in-process with the test Spark session."""

import os

import pytest

from tests.rows import (
    START,
    timestamp_at,
    message,
    make_reading_series,
    values,
    write_csv,
    write_table,
)
from voltweave import schemas
from voltweave.cli import main
from voltweave.streaming.catalog import STREAMS, StreamSetup

NODE_CSV_LINE = "A,Mill,Wind,West,,100,true,,,,"
READING_CSV_LINE = "r,A,2024-03-01T00:00:00Z,1,2,,,,,,,True"

COMMANDS = {
    "query anomaly_count --data {data} --target {out}": "anomaly_count",
    "sql TABLE\tregion_capacity --data {data}": "North",
    "stream node-status --feed {files}/feed --data {data} --target {out} --once": "",
    "regional-summary --nodes {files}/nodes --meters {files}/readings --target {out}": "West",
    "landing-warehouse --landing {files}/landing --nodes {files}/master --target {out}": "surges",
    "export-warehouse --exports {files}/exports --nodes {files}/nodes --target {out}": "clean",
    "direct-warehouse --files {files} --target {out}": "Mill",
    "export --landing {files}/landing --target {out}": "A-0000",
    "publish --readings {files}/readings --target {out}": '"node_id":"A"',
    "files-to-alerts --readings {files}/readings --feed {out}/feed --target {out}": "Outage",
    "compact --table {files}/landing --file-bytes 1000": "bytes",
    "update-nodes --files {files}/nodes --valid-from 2024-03-01 --feed {files}/feed"
    " --data {data} --target {out}": "status",
    "restore --archive {data}/node_lines.parquet --target {out}": "later/a.csv",
    "message-summary --feed {files}/feed --nodes {files}/master --target {out}": "hour_bucket",
    "refresh-hourly --arrivals {files}/landing --target {out}": "",
    "store-by-time --readings {files}/landing --target {out} --hourly": "2024-03-01",
    "merge nodes --files {files}/nodes --target {out}": "inserted",
}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    write_csv(folder / "nodes" / "1.csv", NODE_CSV_LINE)
    write_csv(folder / "readings" / "1.csv", READING_CSV_LINE)
    write_csv(folder / "alerts" / "1.csv")
    write_csv(folder / "exports" / "day" / "1.csv", f",{READING_CSV_LINE},West,Wind")
    write_table(folder / "feed" / "1.parquet", schemas.MESSAGES, [message(1, START)])
    write_table(folder / "master" / "1.parquet", schemas.NODES, [{"node_id": "A"}])
    write_table(
        folder / "landing" / "1.parquet",
        schemas.LANDING,
        make_reading_series("A", outage_flag=[True]),
    )
    return folder


@pytest.mark.parametrize(
    "command", COMMANDS, ids=lambda command: command.partition(" ")[0]
)
def test_command_produces_expected_output(
    awkward, files, tmp_path, capsys, caplog, command
):
    paths = {"data": awkward.folder, "files": files, "out": tmp_path}
    main([arg.format(**paths) for arg in command.split(" ")])
    assert COMMANDS[command] in capsys.readouterr().out + caplog.text
    writes_output = "{out}" in command
    assert (
        any(file.suffix in (".parquet", ".csv") for file in tmp_path.rglob("*"))
        == writes_output
    )


@pytest.mark.parametrize("name", STREAMS)
def test_registered_stream_starts_on_empty_feed(awkward, tmp_path, name):
    (tmp_path / "feed").mkdir()
    config = StreamSetup(
        str(tmp_path / "feed"), awkward, str(tmp_path / "out"), max_files=5
    )
    job = STREAMS[name](config).catch_up()
    assert job.counters and not any(
        counts["rows_read"] for counts in job.counters.values()
    )


def test_monitor_applies_settings_and_max_files(spark, awkward, tmp_path):
    for index, arrival_time in enumerate(
        (START, timestamp_at(minutes=1), timestamp_at(hours=1))
    ):
        rows = [message(index, arrival_time, "hot", voltage_kv=200)]
        write_table(tmp_path / "feed" / f"{index}.parquet", schemas.MESSAGES, rows)
        os.utime(tmp_path / "feed" / f"{index}.parquet", (1e9 + index, 1e9 + index))
    path_args = [
        "--feed",
        tmp_path / "feed",
        "--data",
        awkward.folder,
        "--target",
        tmp_path / "out",
    ]
    settings = ["--settings", '{"overvoltage_window": 60, "end_included": true}']
    main(
        [
            "stream",
            "monitor",
            *map(str, path_args),
            *settings,
            "--max-files",
            "2",
            "--once",
        ]
    )
    windows = spark.read.parquet(str(tmp_path / "out" / "overvoltage"))
    assert sorted(values(windows, "window_end")) == [START, timestamp_at(minutes=1)]
    assert (tmp_path / "out" / "_checkpoints" / "faults" / "commits" / "1").exists()


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "The five nodes that were out longest" in capsys.readouterr().out


def test_unknown_query_exits_with_valid_choices(spark):
    with pytest.raises(SystemExit, match="top_outage_nodes"):
        main(["query", "nothing", "--data", "nowhere"])
