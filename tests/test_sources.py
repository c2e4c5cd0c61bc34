"""Tests for source readers. All files and payloads, including malformed ones, are synthetic."""

import csv
import io
import json
from datetime import date, datetime

from hypothesis import given
from hypothesis import strategies as st

from basinframe import sources
from basinframe.sources import SheetColumn
from tests.support import assert_rows, collect_rows, table
from tests.workbook_files import build_workbook


def make_responses(spark, payloads):
    rows = [(response_id, 200, payload) for response_id, payload in enumerate(payloads)]
    return table(spark, "id int, http_code int, payload string", rows)


def collect_errors(parsed_df):
    return [
        error for _, error in sorted(collect_rows(parsed_df.select("id", "problem")))
    ]


def test_read_index_text_skips_invalid_lines(spark, tmp_path):
    lines = [
        "YR MON TOTAL",
        "",
        " 2024\t2  27.5 0.4 x\r",
        "2024 13 1 1",
        "2024 3 *** 2",
        "2024 4",
    ]
    lines += ["# 2024 5 1", "2024x 6 1 1", "2024 +7 1 1", "99999999999999999999 1 1 1"]
    (tmp_path / "index.txt").write_text("\n".join(lines) + "\n")
    df = sources.read_lines(spark, str(tmp_path)).drop("archivo")
    assert df.count() == len(lines)
    assert_rows(
        sources.read_index_text(df, "linea", "t", "x"), [(3, date(2024, 2, 29), 27.5)]
    )
    anomalies_df = sources.read_index_text(df, "linea", "t", "x", value_position=4)
    assert_rows(
        anomalies_df, [(3, date(2024, 2, 29), 0.4), (5, date(2024, 3, 31), 2.0)]
    )


def test_read_wide_index_text_always_returns_twelve_months(spark):
    df = table(
        spark,
        "line string",
        [("YR JAN FEB",), ("2024 1.5 NaN -2",), ("0999 1",), ("20245 1",)],
    )
    expected = zip(
        [date(2024, month, 1) for month in range(1, 13)], [1.5, None, -2.0] + [None] * 9
    )
    assert_rows(sources.read_wide_index_text(df, "line", "t", "x"), expected)


def test_read_csv_parses_quoted_and_empty_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text('code,volume\n" a,""b""",1.5\n,2\n')
    assert_rows(sources.read_csv(spark, str(tmp_path)), [(' a,"b"', 1.5), (None, 2.0)])


@given(
    records=st.lists(
        st.lists(st.text('a é,"\r\n\\', max_size=5), min_size=1, max_size=4),
        min_size=20,
    ),
    ending=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_records_round_trip(spark, records, ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending).writerows(
        [["B", 'other, "odd"', "A"], *records]
    )
    files_df = table(
        spark, "content string", [("\ufeff" + ending + buffer.getvalue() + ending,)]
    )
    actual = sorted(
        collect_rows(
            sources.read_csv_records(files_df, "content", {"a": "A", "b": "B"})
        )
    )
    assert [row[0] for row in actual] == list(range(1, len(records) + 1))
    for (_, a, b, error), record in zip(actual, records):
        assert (error is None) == (len(record) == 3)
        if error is None:
            assert (a, b) == (record[2] or None, record[0] or None)


def test_read_csv_records_handles_edge_cases(spark):
    long_field = 'x""' * 50_000
    contents = ["", "B\n1", "A", 'A\n5" pipe\n"open', f'"A"\n"{long_field}"']
    files_df = table(spark, "id int, content string", enumerate(contents))
    expected = [
        (0, None, None, "no column A"),
        (1, None, None, "no column A"),
        (3, 1, '5" pipe', None),
        (3, 2, '"open', None),
        (4, 1, 'x"' * 50_000, None),
    ]
    assert_rows(sources.read_csv_records(files_df, "content", {"a": "A"}), expected)


def make_climate_payload(**parameters):
    return json.dumps({"properties": {"parameter": parameters}})


def test_flatten_parameter_json_keeps_only_json_numbers(spark):
    payload = make_climate_payload(
        P={"1": 1, "2": "2.5", "3": [1]}, T={"2": -1e3, "4": None}, X={"5": 1}
    )
    flattened_df = sources.flatten_parameter_json(
        make_responses(spark, [payload]), {"p": "P", "t": "T"}
    )
    expected = [
        ("1", 1.0, None),
        ("2", None, -1000.0),
        ("3", None, None),
        ("4", None, None),
    ]
    assert_rows(flattened_df.select("period", "p", "t"), expected)


def test_flatten_parameter_json_reports_errors_for_invalid_responses(spark):
    valid = make_climate_payload(P={"1": 1})
    malformed = [
        valid[:-1],
        valid + "x",
        valid + "}",
        valid.replace('"', "'"),
        "<h1>502</h1>",
        "",
    ]
    malformed += [valid + ',"x":1', valid + ",{}", valid + '],"x":[1']
    missing_parameter = [
        make_climate_payload(T={}),
        make_climate_payload(P=3),
        make_climate_payload(p={}),
        "[1]",
        "null",
    ]
    df = make_responses(spark, [None, *malformed, *missing_parameter])
    expected = ["no payload"] + ["malformed JSON"] * 9 + ["no parameter P"] * 5
    assert collect_errors(sources.flatten_parameter_json(df, {"p": "P"})) == expected
    rate_limited_df = table(
        spark, "id int, http_code int, payload string", [(0, 429, valid)]
    )
    assert collect_errors(
        sources.flatten_parameter_json(rate_limited_df, {"p": "P"})
    ) == ["HTTP status 429"]


def test_record_keys_are_resolved_per_page_by_first_match(spark):
    pages = [
        [{"z_para": "1"}, {"a_obse": "2", " value\t": 'say "3"'}, {}],
        [{"value_unit": "4", "value": "5", "obse": "6", "para": "7"}],
    ]
    df = make_responses(spark, [json.dumps(page, indent=1) for page in pages])
    expected = [
        (0, 1, "1", None, None),
        (0, 2, None, 'say "3"', None),
        (0, 3, None, None, None),
        (1, 1, "6", "5", None),
    ]
    assert_rows(
        sources.read_json_records(df, {"p": "obse|para", "v": "^value$"}), expected
    )


def test_read_json_records_reports_errors_for_invalid_pages(spark):
    invalid_payloads = [
        '{"v": "1"}',
        '[{"v": 1}]',
        '[{"v": {}}]',
        '[{"v": "1"}',
        '[{"v": "1"}] x',
        "[null]",
    ]
    df = make_responses(
        spark, ["[]", '[{"V": "1"}]', *invalid_payloads, '[{"v": "\\q"}]']
    )
    expected = ["no records", "no key for v"] + [
        "not a JSON array of flat text records"
    ] * 7
    assert collect_errors(sources.read_json_records(df, {"v": "v"})) == expected


def test_read_workbooks_parses_valid_files_and_flags_corrupt_files(spark, tmp_path):
    rows = [
        ["x", *[None] * 26, "t"],
        [1.5, *[None] * 26, 45292.5],
        [],
        [" 2 "],
        ["n/d", 7],
    ]
    files = {
        "shared.xlsx": build_workbook({"Data": rows, "Notes": [["x"], [99]]}),
        "inline.xlsx": build_workbook(
            {"Only": [["t", "note"], ["2024-02-01", 3], [1e9, "ñ&"]]}, inline=True
        ),
        "cut.xlsx": build_workbook({"Data": rows})[:200],
        "other.txt": b"not asked for",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    schema = {
        "x": SheetColumn("x"),
        "t": SheetColumn("t", "time"),
        "n": SheetColumn("note", "text"),
    }
    files_df = sources.read_binary_files(spark, str(tmp_path), "*.xlsx")
    sheets_df = sources.read_workbooks(files_df, "contenido", schema)
    expected = [
        ("Data", 2, 1.5, datetime(2024, 1, 1, 12), None),
        ("Data", 4, 2.0, None, None),
        ("Data", 5, None, None, None),
        ("Only", 2, None, datetime(2024, 2, 1), "3"),
        ("Only", 3, None, None, "ñ&"),
    ]
    assert_rows(
        sheets_df.filter("problem IS NULL").drop("archivo", "problem"), expected
    )
    [(corrupt_path,)] = collect_rows(
        sheets_df.filter("problem IS NOT NULL").select("archivo")
    )
    assert corrupt_path.endswith("cut.xlsx")


def test_sheets_are_listed_in_workbook_order(spark):
    content = build_workbook(
        {"Z": [["a", None, "", 2024], [1], [""], [None, 0]], "Empty": []}
    )
    files_df = table(spark, "id int, content binary", [(0, content), (1, b"PK")])
    expected = [
        (0, 1, "Z", ["a", "2024"], 2),
        (0, 2, "Empty", [], 0),
        (1, None, None, None, None),
    ]
    assert_rows(sources.list_sheets(files_df, "content").drop("problem"), expected)


def test_read_binary_files_limits_task_count_for_many_small_files(spark, tmp_path):
    sc = spark.sparkContext
    max_tasks = max(sc.defaultParallelism, 8)
    for index in range(40 * max_tasks):
        (tmp_path / str(index)).mkdir()
        (tmp_path / str(index) / "rain.xlsx").write_text(str(index))
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    files_df = sources.read_binary_files(spark, str(tmp_path), "*.xlsx")
    assert sorted(int(content) for _, content in collect_rows(files_df)) == list(
        range(40 * max_tasks)
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= max_tasks
    )


def test_read_files_by_suffix_returns_one_dataframe_per_suffix(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    for name in ("a b/1.xlsx", "2.csv", "3.csv.txt", "a b/4.xlsx.csv"):
        (tmp_path / name).write_text(name)
    dfs = sources.read_files_by_suffix(spark, str(tmp_path), [".xlsx", ".csv", ".json"])
    actual = [
        sorted(text for _, text in collect_rows(sources.as_text_files(df)))
        for df in dfs
    ]
    assert actual == [["a b/1.xlsx"], ["2.csv", "a b/4.xlsx.csv"], []]
