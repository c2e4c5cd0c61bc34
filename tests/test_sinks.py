from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from basinframe import operators as ops
from basinframe.runtime import session_settings
from basinframe.sinks import Artifacts
from tests.support import assert_rows, report, table


@pytest.fixture
def out(spark, tmp_path):
    return Artifacts(spark, str(tmp_path / "new" / "folder"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_arbitrary_strings(spark, out, file_format):
    # Synthetic strings covering serialization edge cases.
    strings = [
        None,
        "",
        " ",
        "\ta ",
        '"',
        '""',
        '"a"b',
        "\\",
        '\\"',
        "a,b",
        "#x",
        "null",
        "ñ😀",
    ]
    strings += ["\n", "a\r\nb", "a\rb", "\r", "x" * 20_000]
    rows = list(product(strings, repeat=2))
    assert_rows(
        out.publish(
            "t", table(spark, "a string, b string", rows), file_format=file_format
        ),
        rows,
    )


def test_publish_replaces_all_partitions_even_in_dynamic_overwrite_mode(spark, out):
    out.write("t", table(spark, "y int, x int", [(1, 1), (2, 2)]), partition_by=["y"])
    out.write("other", spark.range(1))
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        published_df = out.publish(
            "t", table(spark, "y int, x int", [(2, 3)]), partition_by=["y"]
        )
    assert_rows(published_df, [(2, 3)])
    assert out.exists("other") and not out.exists("absent")


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "t" / "notes.txt"
    notes_path.parent.mkdir()
    notes_path.write_text("kept")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Artifacts(spark, str(tmp_path)).write("t", spark.range(1))
    assert notes_path.read_text() == "kept"


@pytest.mark.parametrize("name", ["", "..", "a/b", "reports"])
def test_rejects_unsafe_or_reserved_artifact_names(out, name):
    with pytest.raises(ValueError, match="artifact name"):
        out.path(name)


def test_failed_quality_rule_is_reported_without_blocking_write(
    spark, tmp_path, caplog
):
    df = spark.range(10).orderBy(F.desc("id"))
    rule = ops.Rule.at_most("small", F.max("id"), 5)
    Artifacts(spark, str(tmp_path)).write(
        "t", df, metrics={"total": F.sum("id")}, rules=[rule]
    )
    assert report(tmp_path, "t") == {
        "path": str(tmp_path / "t"),
        "rows": 10,
        "total": 45,
        "checks": [{"rule_name": "small", "observed": 9.0, "passed": False}],
    }
    assert "t fails small" in caplog.text


def make_totals(spark, rows):
    return table(spark, "k int, x long", rows)


def add_up(stored, changes):
    return stored.union(changes).groupBy("k").agg(F.sum("x").alias("x"))


def open_table(artifacts):
    return artifacts.table("t", make_totals(artifacts.spark, []), F.col("k") % 2)


def test_upsert_rewrites_only_affected_partitions(spark, out):
    target_table = open_table(out)
    assert_rows(target_table.read(), [])
    target_table.upsert(make_totals(spark, [(1, 10), (2, 20), (3, 30)]), ["k"])
    unaffected_files = {
        path for path in target_table.read().inputFiles() if "part=0" in path
    }
    target_table.upsert(make_totals(spark, [(1, 11), (5, 50)]), ["k"])
    assert_rows(open_table(out).read(), [(1, 11), (2, 20), (3, 30), (5, 50)])
    assert unaffected_files and unaffected_files < set(target_table.read().inputFiles())


def test_merge_is_idempotent_for_replayed_batches(spark, out):
    for batch_id in (0, 0, 1, 1, 0):
        open_table(out).merge(make_totals(spark, [(1, 10)]), add_up, batch_id)
    assert_rows(open_table(out).read(), [(1, 20)])


def test_failed_merge_leaves_table_unchanged(spark, out):
    changes = make_totals(spark, [(1, 10)])
    open_table(out).merge(changes, add_up, 0)
    with pytest.raises(PySparkException):
        open_table(out).merge(
            changes, lambda df, _: df.filter(F.raise_error("lost").isNull()), 1
        )
    assert_rows(open_table(out).read(), [(1, 10)])
    open_table(out).merge(changes, add_up, 1)
    assert_rows(open_table(out).read(), [(1, 20)])


def test_superseded_lists_versions_without_active_partitions(spark, out):
    target_table = open_table(out)
    for rows in ([(1, 1), (2, 2)], [(1, 3)], [(1, 4)]):
        target_table.upsert(make_totals(spark, rows), ["k"])
    [superseded_path] = target_table.superseded()
    assert "version-0000000002" in superseded_path


def test_conflicting_writer_is_rejected(spark, out):
    first_writer = open_table(out)
    second_writer = open_table(out)
    first_writer.create(make_totals(spark, [(1, 1)]))
    with pytest.raises(FileExistsError):
        second_writer.create(make_totals(spark, [(1, 2)]))
    assert_rows(open_table(out).read(), [(1, 1)])
