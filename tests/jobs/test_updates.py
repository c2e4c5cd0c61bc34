"""Jobs that keep stored tables current, run again as more data lands."""

import csv
import io
import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basinframe import streaming
from basinframe.plans import climate, context, hydrology
from basinframe.runtime import session_settings
from basinframe.sinks import MergedTable
from basinframe.sinks.storage import Folder
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_raw_rows,
    write_raw_tables,
    report,
    collect_rows,
)


@pytest.fixture
def sample(sample_data):
    return lambda name, scale="sf0.001": pq.read_table(
        sample_data / scale / f"{name}.parquet"
    )


def inject_commit_failure(monkeypatch, number, table):
    """Stop a job just before it commits a table's ``number``-th version."""
    commit = Folder.write_new

    def stop_or_commit(folder, name, text):
        if int(name.removesuffix(".json")) == number and f"/{table}/" in folder._path:
            raise OSError("stopped")
        commit(folder, name, text)

    monkeypatch.setattr(Folder, "write_new", stop_or_commit)


@pytest.mark.parametrize("name", streaming.__all__)
def test_a_stream_resumes_with_late_rows(spark, sample, tmp_path, name):
    job = getattr(streaming, name)
    data_dir = tmp_path / "in [1]"
    out = str(tmp_path / "out")
    levels = sample("river_levels")
    pages = sample("lab_pages", "sf0.01")
    # What lands second is scattered over time, but leaves the history that limits are fitted on.
    is_late = (pc.field("recibido") >= datetime(2024, 1, 1)) & (
        pc.day(pc.field("recibido")) < 15
    )
    write_raw_tables(
        data_dir,
        basins=sample("basins"),
        river_levels=levels.filter(~is_late),
        lab_pages=pages[:25],
    )
    job(spark, str(data_dir), out)
    append_raw_rows(data_dir, "river_levels", levels.filter(is_late))
    append_raw_rows(data_dir, "lab_pages", pages[25:])
    job(spark, str(data_dir), out)

    whole = write_raw_tables(
        tmp_path / "whole",
        basins=sample("basins"),
        river_levels=levels,
        lab_pages=pages,
    )
    assert_matches_sql(job(spark, str(data_dir), out), name, whole)


@pytest.mark.parametrize(
    ("job", "last_table"),
    [
        (streaming.stream_load_gate, "load_gate"),
        (streaming.stream_station_latest, "station_latest"),
        (streaming.stream_level_ingest, "quarantined_readings"),
        (streaming.stream_duplicate_audit, "seen_readings"),
        (streaming.stream_lab_monthly, "lab_monthly"),
    ],
)
def test_a_batch_that_failed_is_counted_once(
    spark, sample, tmp_path, monkeypatch, job, last_table
):
    levels = sample("river_levels")
    pages = sample("lab_pages", "sf0.01")
    out = str(tmp_path / "out")
    data_dir = write_raw_tables(
        tmp_path, river_levels=levels[3000:], lab_pages=pages[25:]
    )
    job(spark, data_dir, out)
    append_raw_rows(tmp_path, "river_levels", levels[:3000])
    append_raw_rows(tmp_path, "lab_pages", pages[:25])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_commit_failure(patch, 2, last_table)
        job(spark, data_dir, out)
    assert_matches_sql(job(spark, data_dir, out), job.__name__, data_dir)
    assert not spark.streams.active


def test_a_stream_with_an_interval_runs_until_it_is_stopped(spark, sample, tmp_path):
    job = streaming.stream_load_gate
    levels = sample("river_levels")
    data_dir = write_raw_tables(tmp_path, river_levels=levels[:3000])
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            job, spark, data_dir, str(tmp_path / "out"), every="1 second"
        )
        while not (spark.streams.active or running.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            append_raw_rows(tmp_path, "river_levels", levels[3000:])
            query.processAllAvailable()
            assert not running.done()
        finally:
            query.stop()
    assert_matches_sql(running.result(), job.__name__, data_dir)


def test_bad_readings_are_quarantined_and_fail_their_day(spark, tmp_path):
    landed = datetime(2026, 1, 1)
    readings = [
        (1, "2025-12-31", "1,5", "4", "-74", landed),
        (2, "2025-12-31", "1", "4", "-74", landed),
    ]
    data_dir = write_raw_tables(tmp_path / "in", river_levels=readings)
    streaming.stream_level_ingest(spark, data_dir, str(tmp_path))
    quarantine = spark.read.parquet(
        str(tmp_path / "quarantined_readings" / "version-*")
    )
    assert_rows(
        quarantine.select("verdict", "valorobservado_text"), [("bad_level", "1,5")]
    )
    streaming.stream_load_gate(spark, data_dir, str(tmp_path))
    assert report(tmp_path, "failed_load_days")["rows"] == 1


def test_scaling_limits_outlive_a_restart(spark, tmp_path):
    def reading(level, year):
        return 1, "2020-01-01", level, "4", "-74", datetime(year, 1, 1)

    data_dir = write_raw_tables(
        tmp_path, river_levels=[reading("0", 2020), reading("2", 2021)]
    )
    streaming.stream_scaled_levels(spark, data_dir, str(tmp_path / "out"))
    append_raw_rows(tmp_path, "river_levels", [reading("4", 2022), reading("3", 2025)])
    scaled = streaming.stream_scaled_levels(spark, data_dir, str(tmp_path / "out"))
    assert_rows(scaled, [(1, datetime(2020, 1, 1), 3.0, 1.5, True)])


def test_loads_resume_after_a_stop_and_count_once(spark, sample, tmp_path, monkeypatch):
    job = hydrology.hydrology_incremental_update
    out = tmp_path / "out"
    levels = sample("river_levels")
    later = pc.field("recibido") > datetime(2026, 2, 15)
    data_dir = write_raw_tables(tmp_path, river_levels=levels.filter(~later))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_commit_failure(patch, 2, "station_monthly_levels")
        job(spark, data_dir, str(out))
    job(spark, data_dir, str(out))
    append_raw_rows(tmp_path, "river_levels", levels.filter(later))
    job(spark, data_dir, str(out))

    versions = set(out.glob("station_monthly_levels/version-*"))
    result = job(spark, data_dir, str(out))
    assert_matches_sql(result, job.__name__, data_dir)
    assert set(out.glob("station_monthly_levels/version-*")) == versions
    assert any("version-0000000001" in path for path in result.inputFiles())


def test_files_count_whatever_arrival_time_they_carry(spark, tmp_path, monkeypatch):
    def reading(month, level, night):
        return 1, f"2026-{month}-01", level, "4", "-74", datetime(2026, 3, night)

    job = hydrology.hydrology_incremental_update
    out = str(tmp_path / "out")
    data_dir = write_raw_tables(tmp_path, river_levels=[reading("01", "1", 9)])
    job(spark, data_dir, out)
    append_raw_rows(
        tmp_path, "river_levels", [reading("01", "2", 9), reading("02", "3", 9)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_commit_failure(patch, 2, "station_monthly_levels")
        job(spark, data_dir, out)
    append_raw_rows(tmp_path, "river_levels", [reading("03", "4", 8)])
    expected = [
        (1, date(2026, 1, 1), 2, 1.5, datetime(2026, 3, 9)),
        (1, date(2026, 2, 1), 1, 3.0, datetime(2026, 3, 9)),
        (1, date(2026, 3, 1), 1, 4.0, datetime(2026, 3, 8)),
    ]
    assert_rows(job(spark, data_dir, out), expected)


def test_an_upsert_writes_only_where_a_new_request_wins(spark, sample, tmp_path):
    job = climate.climate_refresh_upsert
    out = tmp_path / "out"
    # A made-up response with one month.
    months = dict.fromkeys(["PRECTOTCORR", "T2M_MAX", "T2M_MIN"], {"202001": 1})
    payload = json.dumps({"properties": {"parameter": months}})

    def written_after(*requests):
        before = set(out.glob("*/version-*/part=*"))
        append_raw_rows(
            tmp_path,
            "climate_payloads",
            [(n, "A", "Sur", *rest) for n, *rest in requests],
        )
        assert_matches_sql(job(spark, data_dir, str(out)), job.__name__, data_dir)
        return Counter(
            path.parts[-3] for path in set(out.glob("*/version-*/part=*")) - before
        )

    data_dir = write_raw_tables(tmp_path, node_climate=sample("node_climate"))
    first = written_after(
        (1, datetime(2026, 2, 1), 200, payload), (2, datetime(2026, 2, 1), 500, "")
    )
    assert first["node_climate"] > 1
    assert written_after() == {}
    assert written_after((3, datetime(2026, 1, 1), 200, payload)) == {
        "node_climate_inputs": 1
    }
    assert written_after((4, datetime(2026, 3, 1), 200, payload))["node_climate"] == 1
    assert report(out, "unusable_climate_requests")["rows"] == 1


def test_older_climate_requests_may_land_later(spark, sample, tmp_path):
    job = climate.climate_refresh_upsert
    out = str(tmp_path / "out")
    requests = sample("climate_payloads", "sf0.01").sort_by("recibido")
    data_dir = write_raw_tables(
        tmp_path, node_climate=sample("node_climate"), climate_payloads=requests[40:]
    )
    job(spark, data_dir, out)
    append_raw_rows(tmp_path, "climate_payloads", requests[:40])
    assert_matches_sql(job(spark, data_dir, out), job.__name__, data_dir)


def test_the_latest_reservoir_figure_wins(spark, tmp_path):
    header = "Fecha,CodigoEmbalse,VolumenUtilDiarioMasa\n"
    early = datetime(2026, 1, 1)
    late = datetime(2026, 2, 1)
    volumes = [
        ("2025-01-01", "A", 1.0),
        ("2025-01-01T09:00:00", "A", 3.0),
        ("2025-01-02", "A", None),
    ]
    # Publications made up for the test, with a short record and a file that lacks columns.
    files = [
        (
            "z",
            early,
            header + "2025-01-02,A,10\n2025-01-03,A,10\n2025-01-01,A,ND\nshort",
        ),
        ("a", late, header + "2025-01-02,A,20\n2025-01-03,A,20\n2025-01-03,,99"),
        ("b", late, header + "2025-01-03,A,31\n2025-01-03,A,30"),
        ("c", late, "Fecha\n2025-01-01"),
    ]
    data_dir = write_raw_tables(
        tmp_path / "in", reservoir_volumes=volumes, reservoir_files=files
    )
    expected = [
        ("A", date(2025, 1, 1), 2.0, None, "kept"),
        ("A", date(2025, 1, 2), 20.0, "a", "updated"),
        ("A", date(2025, 1, 3), 30.0, "b", "inserted"),
    ]
    for _ in range(2):
        assert_rows(context.reservoir_upsert(spark, data_dir, str(tmp_path)), expected)
    rejected = pq.read_table(tmp_path / "rejected_reservoir_records").drop_columns(
        "problem"
    )
    assert_rows(rejected, [("z", 4), ("c", None)])


def test_sample_publications_read_as_with_the_csv_module(spark, sample, data_dir):
    def parsed(parse, text):
        try:
            return parse(text)
        except ValueError:
            return None

    expected = []
    for name, _, content in collect_rows(sample("reservoir_files", "sf0.01")):
        header, *records = filter(
            None, csv.reader(io.StringIO(content.lstrip("\ufeff"), newline=""))
        )
        for number, record in enumerate(records, start=1):
            if len(record) == len(header) and "VolumenUtilDiarioMasa" in header:
                fields = dict(zip(header, record))
                day = parsed(date.fromisoformat, fields["Fecha"])
                code = fields["CodigoEmbalse"]
                expected.append(
                    (
                        name,
                        number,
                        day,
                        code or None,
                        parsed(float, fields["VolumenUtilDiarioMasa"]),
                    )
                )
    assert_rows(context.reservoir_csv_load(spark, data_dir), expected)


def test_a_larger_batch_of_deliveries_is_tallied_by_more_tasks(
    spark, tmp_path, monkeypatch
):
    job = streaming.stream_duplicate_audit
    out = tmp_path / "out"
    append, tasks = MergedTable.append, []

    def counting(table, rows, progress):
        tasks.append(rows.rdd.getNumPartitions())
        append(table, rows, progress)

    def delivery(stations, level, month):
        received = datetime(2024, month, 1)
        return [
            (station, "2024-01-01", level, "0", "0", received)
            for station in range(stations)
        ]

    monkeypatch.setattr(MergedTable, "append", counting)
    cores = spark.sparkContext.defaultParallelism
    data_dir = write_raw_tables(tmp_path, river_levels=delivery(500 * cores, "1", 1))
    with session_settings(
        spark, {"spark.basinframe.taskBytes": "1500"}, exclusive=False
    ):
        assert_rows(job(spark, data_dir, str(out)), [])
        first = tasks[-1]
        append_raw_rows(
            tmp_path,
            "river_levels",
            delivery(2000 * cores, "1", 2) + delivery(5, "2", 3),
        )
        assert_matches_sql(job(spark, data_dir, str(out)), job.__name__, data_dir)
    assert tasks[-1] > 2 * first
