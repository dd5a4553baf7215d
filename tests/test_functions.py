"""Unit tests for the column functions, using hand-picked values."""

from datetime import UTC, date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from cellgauge.functions import filenames, jsontext, ldn, times, values
from tests.support.rows import collect_rows


def assert_function_results(spark, column_fn, cases: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in cases], "text string")
    results = collect_rows(
        input_df.select("text", column_fn(F.col("text")).alias("result"))
    )
    assert {row["text"]: row["result"] for row in results} == cases


def test_parses_numbers(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            " ",
            ".",
            "12,5",
            "NaN",
            "Infinity",
            "1.5f",
            "0x10",
            "1e999",
            "٣",
            "NULL",
        ]
    )
    assert_function_results(
        spark,
        values.number,
        {"007": 7, "+4": 4, ".5": 0.5, "5.": 5, "1e2": 100, " 7.5 ": 7.5}
        | invalid_cases,
    )
    assert_function_results(
        spark, values.counter_value, {"NIL": 0, " NIL ": None, "nil": None, "-2": -2}
    )


def test_integer_counters_truncate_toward_zero(spark):
    truncation_cases = {
        "12.7": 12,
        "-3.9": -3,
        ".5": 0,
        "-.5": 0,
        " 7.5 ": 7,
        "0.99999999999999999": 0,
        "NIL": 0,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648.5": -(2**31),
        "2147483648": None,
        "9" * 30: None,
    }
    assert_function_results(
        spark,
        values.whole_counter_value,
        truncation_cases | boundary_cases | {"1e3": None, "-": None, None: None},
    )
    assert_function_results(
        spark,
        values.integer,
        {"+4": 4, "-007": -7, "4.0": None, " 4": None, "2147483648": None},
    )


def test_iso_timestamps_require_utc_offset(spark):
    nine_utc = datetime(2025, 3, 9, 9)
    valid_cases = {
        "2025-03-09T09:00:00Z": nine_utc,
        "2025-03-09T14:45:00+05:45": nine_utc,
        "2025-03-08T23:00:00-10:00": nine_utc,
    }
    fractional_cases = {"2025-03-09T09:00:00.25Z": nine_utc + timedelta(seconds=0.25)}
    invalid_inputs = [
        "2025-03-09T09:00:00",
        "2025-03-09 09:00:00Z",
        "2025-02-30T09:00:00Z",
        "2025-03-09T09:00:00Z\n",
        None,
    ]
    assert_function_results(
        spark,
        times.iso_time,
        valid_cases | fractional_cases | dict.fromkeys(invalid_inputs),
    )


def test_report_times_parse_as_utc_in_session_timezone_dst_gap(spark):
    invalid_cases = dict.fromkeys(
        ["3-9-2025 02:30", "02-30-2025 10:00", "03-09-2025 24:00", "", None]
    )
    assert_function_results(
        spark,
        times.report_time,
        {"03-09-2025 02:30": datetime(2025, 3, 9, 2, 30)} | invalid_cases,
    )


def test_report_times_are_formatted_in_utc(spark):
    time_strings = [
        "03-09-2025 02:30",
        "11-02-2025 01:30",
        "12-31-1969 23:59",
        "01-01-2100 00:00",
        None,
    ]
    cases = dict(zip(time_strings, time_strings))
    assert_function_results(
        spark, lambda text: times.format_report_time(times.report_time(text)), cases
    )


def test_timestamps_truncate_to_utc_hour_and_day(spark):
    before_utc_midnight = "2025-03-10T00:59:59+01:00"
    before_epoch = "1969-12-31T23:59:59.5Z"
    hour_cases = {
        before_utc_midnight: datetime(2025, 3, 9, 23),
        before_epoch: datetime(1969, 12, 31, 23),
    }
    assert_function_results(
        spark, lambda text: times.hour_start(times.iso_time(text)), hour_cases
    )
    assert_function_results(
        spark,
        lambda text: times.utc_date(times.iso_time(text)),
        {before_utc_midnight: date(2025, 3, 9), None: None},
    )


def test_parses_period_seconds(spark):
    assert_function_results(
        spark,
        times.period_seconds,
        {"PT900S": 900, "PT007S": 7, "PT15M": None, "PT99999999999S": None, None: None},
    )


def test_string_filters_keep_all_timestamps_in_range(spark):
    start = datetime(2025, 3, 9, 1, tzinfo=timezone(timedelta(hours=1)))
    end = datetime(2025, 3, 9, 23)
    iso_cases = {
        "2025-03-08T06:00:00-18:00": True,
        "2025-03-10T16:59:59+18:00": True,
        "2025-03-07T23:59:59Z": False,
    }
    assert_function_results(
        spark, lambda text: times.iso_range_pushdown_filter(text, start, end), iso_cases
    )
    report_cases = {
        "03-09-2025 00:00": True,
        "03-09-2025 22:59": True,
        "03-09-2025 23:00": False,
        "03-09-2024 12:00": False,
    }
    assert_function_results(
        spark, lambda text: times.report_time_in_range(text, start, end), report_cases
    )
    year_boundary_cases = {
        "12-31-2024 23:00": True,
        "01-01-2025 00:00": True,
        "12-31-2025 23:00": False,
    }
    assert_function_results(
        spark,
        lambda text: times.report_time_in_range(
            text, datetime(2024, 12, 31, tzinfo=UTC), end
        ),
        year_boundary_cases,
    )


def test_extracts_ldn_components(spark):
    assert_function_results(
        spark,
        ldn.node_of,
        {
            "eNB=77,Cell=3": "77",
            "a=b=c": "b",
            "x,y=1": "1",
            "=": "",
            "": None,
            None: None,
        },
    )
    assert_function_results(
        spark, ldn.peer_of, {"eNB=1,Peer=9,Peer=8": "9", "Peer=9": "", None: None}
    )
    assert_function_results(
        spark,
        ldn.object_paths,
        {"a=1, b=2,": ["a=1", "a=1, b=2", "a=1, b=2,"], "a": ["a"]},
    )


def test_file_name_extensions_and_counter_suffixes(spark):
    assert_function_results(
        spark,
        filenames.unpacked_name,
        {"b.xml.gz": "b.xml", "c.gz": "c.xml", "d.gz.1.gz": "d.xml.1.xml"},
    )
    assert_function_results(
        spark,
        lambda name: filenames.add_counter_suffix(name, F.lit(2)),
        {"a.xml.gz": "a.xml_2.gz", ".gz": "_2.gz"},
    )
    suffix_cases = {
        "a_1_2.gz": {"file_name": "a_1.gz", "counter": 2},
        "a_02.gz": None,
        "a_0.gz": None,
        "a.gz": None,
    }
    assert_function_results(spark, filenames.split_counter, suffix_cases)


def test_timestamped_file_names(spark):
    timestamp = times.timestamp_literal(datetime(2025, 3, 9, 5, 4, 3, 999_999))
    assert_function_results(
        spark,
        lambda name: filenames.CSV_BACKUP.of(name, timestamp),
        {"a.csv": "20250309050403_a.csv"},
    )
    assert_function_results(
        spark,
        lambda name: filenames.STAGED_ARCHIVE.of(name, timestamp),
        {"a.json": "processed_20250309_050403_a.json"},
    )
    assert_function_results(
        spark,
        filenames.STAGED_BACKUP.original,
        {"backup_20250309_050403_x_a": "x_a", "backup_2025_1_a": None},
    )


def test_parse_fields_requires_single_complete_json_object(spark):
    # The malformed inputs are synthetic.
    trailing_content = [
        '{"a":1} x',
        "{}{}",
        '{},"size":13}',
        '{},"a":1',
        '{},"value":{}',
        '{},"":{}',
        '{},"1":null}}',
        "{}}",
    ]
    reopened_object = '{}},"members":{"":{}'
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        *trailing_content,
        reopened_object,
    ]
    assert_function_results(
        spark,
        jsontext.parse_fields,
        {' {"a": 1} ': [("a", "1")], "{}": []} | dict.fromkeys(invalid_inputs),
    )


def test_duplicate_json_key_uses_last_value(spark):
    cases = {
        '{"a":1,"b":2,"a":3}': "3",
        '{"a":1,"a":null}': None,
        '{"b":2}': None,
        "{}": None,
        None: None,
    }
    assert_function_results(
        spark,
        lambda text: jsontext.get_last_value(jsontext.parse_fields(text), F.lit("a")),
        cases,
    )


def test_may_contain_any_handles_unicode_escapes(spark):
    cases = {'{"a":"Cpu"}': True, '{"a":"\\u0043pu"}': True, '{"a":"Mem"}': False}
    assert_function_results(
        spark, lambda text: jsontext.may_contain_any(text, "Cpu"), cases
    )


def test_extracts_json_field_types(spark):
    text = (
        '{"a":1,"s":"12","n":-1e3,"t":true,"z":null,"l":["x"],"o":{"a":"\\""},"a":"[]"}'
    )
    expected_types = [
        "string",
        "number",
        "boolean",
        "null",
        "array",
        "object",
        "string",
    ]
    assert_function_results(
        spark,
        lambda text: jsontext.extract_field_types(text)["json_type"],
        {text: expected_types, "{}": [], "[1]": None},
    )
