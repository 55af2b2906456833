"""Tests for file, CSV and message sources. Malformed lines and message bodies are synthetic."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, count_shuffled_rows
from tests.rows import START, message, values, write_csv
from voltweave import schemas
from voltweave.session import scoped_settings
from voltweave.sinks import files
from voltweave.sinks.files import restore_files
from voltweave.sinks.messages import to_kafka_records
from voltweave.sources import lenient
from voltweave.sources.csv_lines import parse_typed
from voltweave.sources.files import list_files, read_lines
from voltweave.sources.messages import (
    decode_messages,
    from_kafka_records,
    validate_messages,
)

SAMPLE_SCHEMA = schemas.build_schema(
    id=schemas.STRING, amount=schemas.ENERGY, flag=schemas.BOOLEAN
)


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    contents = {
        "big.csv": [f"line {n}" * (n % 3) for n in range(3000)],
        "sub dir/é+%.csv": ["x"],
    }
    for name, lines in contents.items():
        write_csv(tmp_path / name, *lines, end="\r\n")
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "4000"}
    with scoped_settings(
        spark, {**small_split_conf, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        lines_df = read_lines(spark, str(tmp_path))
        actual = lines_df.collect()
    assert count_shuffled_rows(lines_df) == 0
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    expected = [
        (name, line_no, text)
        for name, lines in contents.items()
        for line_no, text in enumerate(["header", *lines], start=1)
    ]
    assert_same_rows(actual, expected)


def test_read_lines_supports_single_file_with_custom_line_separator(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "one", "two", end="|")
    lines = read_lines(spark, str(tmp_path / "a.csv"), "|").collect()
    assert_same_rows(
        lines, [("a.csv", 1, "header"), ("a.csv", 2, "one"), ("a.csv", 3, "two")]
    )


def test_restore_files_round_trips_archive(spark, make, tmp_path):
    archive = [("in/Ø b.csv", n, "ü" * (n % 4)) for n in range(1, 5001)] + [
        ("only.csv", 1, "h")
    ]
    output_dir = str(tmp_path / "with blank")
    restore_files(make.table(schemas.LINES, archive[::-1]), output_dir)
    (tmp_path / "with blank" / "_SUCCESS").write_text("marker")
    assert_same_rows(read_lines(spark, output_dir).collect(), archive)
    assert_same_rows(
        list_files(spark, output_dir).collect(),
        [("in/Ø b.csv", 20_000), ("only.csv", 2)],
    )


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    task_counts = []
    original_in_tasks = files._in_tasks

    def spy_in_tasks(df, handler):
        task_counts.append(
            df.select(F.spark_partition_id(), "*").toPandas().iloc[:, 0].nunique()
        )
        original_in_tasks(df, handler)

    monkeypatch.setattr(files, "_in_tasks", spy_in_tasks)
    columns = ("'a.csv' AS file_name", "id AS line_no", "hex(id) AS line_text")
    archive = spark.range(1, 40_000).selectExpr(*columns)
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        restore_files(archive, str(tmp_path / "mounted"))
        files._write_as_streams(archive, (tmp_path / "streamed").as_uri())
    assert task_counts[0] > 2
    for output_dir in ("mounted", "streamed"):
        content = (tmp_path / output_dir / "a.csv").read_text()
        assert content == "".join(f"{line_no:X}\n" for line_no in range(1, 40_000))


def test_restore_files_rejects_path_traversal(make, tmp_path):
    with pytest.raises(Exception, match="leads out of the folder"):
        restore_files(
            make.table(schemas.LINES, [("../a.csv", 1, "h")]), str(tmp_path / "stage")
        )


def test_parse_typed_reports_first_rejection_reason_per_line(make):
    expected_by_line = {
        "a,1.5,TRUE": (None, None),
        '"a,b",NULL,': (None, None),
        'a,"null",""': (None, None),
        "": ("field_count", None),
        ",oops": ("field_count", None),
        "a,1,true,": ("field_count", None),
        '"a,1,true': ("field_count", None),
        "," * 30_000: ("field_count", None),
        "NULL,oops,true": ("missing_id", 1),
        "a,oops,oops": ("bad_value", 2),
        "#a,1,yes": ("bad_value", 3),
    }
    parsed_df = parse_typed(make.lines(*expected_by_line), SAMPLE_SCHEMA)
    assert values(parsed_df, "reason", "field_position") == [
        ("header", None),
        *expected_by_line.values(),
    ]


@pytest.mark.parametrize("separator", [",", ";"])
def test_parse_typed_round_trips_csv_writer_output(make, separator):
    rng = random.Random(7)
    rows = [
        tuple("".join(rng.choices("a \"',;\\#é", k=rng.randrange(5))) for _ in range(3))
        for _ in range(2000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(rows)
    schema = schemas.build_schema(a=schemas.STRING, b=schemas.STRING, c=schemas.STRING)
    parsed_df = parse_typed(
        make.lines(*buffer.getvalue().splitlines()), schema, separator, False
    )
    expected = [tuple(field or None for field in row) for row in rows]
    assert values(parsed_df.where("reason IS NULL"), "a", "b", "c") == expected


def test_lenient_meter_line_parsing(make):
    parsed_df = lenient.parse_meter_lines(
        make.lines(
            ",NULL,2024-03-01 07:15,,1.5,,,junk,junk, TRUE ",
            "r,n,2024-03-01,1,1,1,1,1,1,?,0,surplus,surplus",
            "r,n,2024-03-01,1,1,1,1,1,1",
            "r,n,2024-03-01,1,NULL,1,1,1,1,true",
            "r,n,2024-02-30,1,NaN,1,1,1,1,true",
        )
    )
    valid_df = parsed_df.where("reason IS NULL")
    assert values(valid_df, *valid_df.columns[:8]) == [
        ("", "NULL", date(2024, 3, 1), 0, 1.5, 0, 0, True),
        ("r", "n", date(2024, 3, 1), 1, 1, 1, 1, False),
    ]
    rejections = values(parsed_df, "reason", "field_position")[3:]
    assert rejections == [("field_count", None), ("bad_value", 5), ("bad_value", 3)]


def test_lenient_parser_accepts_finite_numbers_of_any_length(make):
    valid_numbers = [
        "10000000000",
        "9" * 14,
        "0.123456789012",
        "-" + "9" * 308,
        "0." + "3" * 400,
    ]
    invalid_numbers = ["9" * 400, "Infinity", "1d", "0x1p3", "4.1.7", "--"]
    lines = make.lines(
        *(
            f"r,n,2024-03-01,{text},,,,,,true"
            for text in valid_numbers + invalid_numbers
        )
    )
    valid_df = lenient.parse_meter_lines(lines).where("reason IS NULL")
    assert values(valid_df, "consumption_mwh") == [
        float(text) for text in valid_numbers
    ]


def test_parse_meter_lines_supports_custom_field_order(make):
    field_order = [
        name.replace("reading_timestamp", "timestamp")
        for name in schemas.READINGS.names
    ]
    lines = make.lines("r,n,2024-03-01T00:00:00Z,1,2,3,220,50,0.9,12,False,True")
    valid_df = lenient.parse_meter_lines(lines, field_order).where("reason IS NULL")
    assert values(valid_df, "power_factor", "outage_flag") == [(0.9, True)]


def test_node_lookup_keeps_first_valid_line_per_node(make):
    lines = make.lines(
        "A,,Gas,West,,NULL,true", "A,,,NULL,,,true", "A,,Wind,East,,5,false", "B,x"
    )
    lookup = lenient.build_node_lookup(
        lenient.parse_node_lines(lines).where("reason IS NULL")
    )
    assert_same_rows(lookup.collect(), [("A", "", "NULL", 0, True, 2)])


def test_only_complete_json_objects_are_decoded(make):
    bodies = [
        " {} \n",
        None,
        "",
        "[]",
        "[{}]",
        '"{}"',
        "{} x",
        '{"node_id": "A"',
        "{'a': 'b'}",
    ]
    bodies += [
        "{}{}",
        "{} junk}",
        "{}}",
        "{},{}",
        "{}]",
        '{},{"_end":""}]',
        "null",
        "5",
        '""',
    ]
    messages = make.messages(
        {"message_id": n, "body": body} for n, body in enumerate(bodies)
    )
    assert values(decode_messages(messages), "message_id", "node_id") == [(0, None)]


def test_validate_messages_reports_first_error_per_message(make):
    messages = [
        message(1, START, consumption_mwh="", extra="ignored"),
        {**message(2, START), "body": "{"},
        message(3, START, node_id="", timestamp="pending"),
        message(4, START, outage_flag="true", voltage_kv="NaN"),
        message(5, START, outage_flag="true"),
    ]
    assert values(
        validate_messages(make.messages(messages)), "reason", "field_name"
    ) == [
        (None, None),
        ("not_object", None),
        ("missing_key", "node_id"),
        ("bad_value", "voltage_kv"),
        ("bad_value", "outage_flag"),
    ]


def test_kafka_records_convert_to_and_from_messages(make):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    sent_at = datetime(2024, 3, 1, tzinfo=UTC)
    records = make.table(
        schema, [(b"A", b"{}", p, o, sent_at) for p, o in ((0, 1), (1, 1), (0, 2))]
    )
    messages = from_kafka_records(records)
    ids = values(messages, "message_id")
    assert messages.schema.simpleString() == schemas.MESSAGES.simpleString()
    assert ids == sorted(set(ids)) and messages.first()[1:] == (START, "A", "{}")
    assert (
        to_kafka_records(messages).collect() == records.select("key", "value").collect()
    )
