"""Tests for CSV I/O, upload ingestion, versioned outputs and the checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from evenhand.cluster import materialize, new_scratch_path, get_checkpoint_dir
from evenhand.datasets import APPLICATIONS, CANDIDATES, Field
from evenhand.operators.columns import drop_columns
from evenhand.operators.prepare import prepare
from evenhand.plans.loading import load_csv_folder
from evenhand.sources import files, uploads
from evenhand.sources.csv_files import read_csv, read_report, write_report
from evenhand.sources.tables import read_table
from evenhand.sources.versions import VersionedFolder
from tests.compare import assert_rows

LINES = "file_id long, line_no long, dataset string, line_text string"


def test_report_round_trip_preserves_strings_and_numbers(spark, table, tmp_path):
    # Synthetic strings that CSV dialects handle inconsistently.
    texts = [
        '"',
        '""x',
        "a,b",
        "back\\",
        '\\"',
        "\nline\r\nbreaks\r",
        "#hash",
        "\xa0🙂",
        None,
    ]
    numbers = [
        0.1 + 0.2,
        5e-324,
        float("inf"),
        float("-inf"),
        None,
        -0.0,
        1e300,
        1.0,
        None,
    ]
    rows = list(zip(range(len(texts)), texts, numbers))
    write_report(
        table("id int, text string, x double", rows).repartition(3),
        f"{tmp_path}/report",
    )
    assert (
        sorted(map(tuple, read_report(spark, f"{tmp_path}/report").collect())) == rows
    )
    assert all(
        f.read_text().startswith("id,text,x\n") for f in tmp_path.glob("report/*.csv")
    )


def test_missing_report_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No finished report"):
        read_report(spark, f"{tmp_path}/absent")


def test_schema_is_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b'a,b.c,d\r\n 1 ,2,NA\r\n"2.5",n/a,\r\n')
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("a", "double"), ("b.c", "string"), ("d", "string")]
    assert_rows(df, [(1.0, "2", None), (2.5, "n/a", None)])


def test_large_integers_preserve_precision(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"id,huge\n{2**60},1\n+{2**60 + 1},{2**64}\nNA,2\n"
    )
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert df.dtypes == [("id", "bigint"), ("huge", "double")]
    assert [row.id for row in df.collect()] == [2**60, 2**60 + 1, None]


@pytest.mark.parametrize(
    ("last", "is_split"), [("one line", True), ("two\nlines", False)]
)
def test_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, configure, last, is_split
):
    (tmp_path / "in.csv").write_text("text\n" + '"a,b"\n' * 3000 + f'"{last}"\n')
    configure("spark.sql.files.maxPartitionBytes", "4096")
    df = read_csv(spark, str(tmp_path / "in.csv"))
    assert_rows(df.groupBy("text").count(), [("a,b", 3000), (last, 1)])
    assert (df.rdd.getNumPartitions() > 1) == is_split


def test_maps_columns_by_header_and_quarantines_files_with_missing_columns(
    spark, tmp_path
):
    # Synthetic files, some intentionally malformed.
    file_contents = {
        "plain": "A,B\n1,x\n\n2\n",
        "turned": '\ufeff"B", Note ,A\ny,"n,b",3\n',
        "lacking": "A,b\n4,z\n",
        "only_header": "B,A\n",
        "empty": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / f"{name}.csv").write_text(text, encoding="utf-8")
    fields = [Field("a", "A", "bigint"), Field("b", "B", "string")]
    output = load_csv_folder(spark, f"{tmp_path}/in", fields, f"{tmp_path}/out")
    assert_rows(output.table("records"), [(1, "x"), (3, "y")])
    assert_rows(
        output.table("quarantine").select("record.a", "problem", "missing_column"),
        [(2, "too_few_fields", None), (4, "missing_column", "B")],
    )


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, n_lines in (("big", 3000), ("small", 2)):
        text = "".join(f"{name} {line_no}\r\n" for line_no in range(1, n_lines + 1))
        (tmp_path / f"{name}.csv").write_text(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = uploads.read_upload_files(spark, str(tmp_path), CANDIDATES).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(lines) == 3002
    assert all(
        line.line_text == f"{Path(line.file_id).stem} {line.line_no}" for line in lines
    )


def test_quarantines_malformed_lines_and_assigns_record_ids(
    spark, table, tmp_path, no_broadcast
):
    # Synthetic lines, two of them intentionally malformed.
    valid_line = ",".join("1" * 11)
    texts = {
        (9, 1): "header",
        (9, 2): valid_line,
        (9, 3): "1,2",
        (9, 5): valid_line,
        (9, 6): " ",
    }
    texts |= {(-4, 7): valid_line, (-4, 8): f'{valid_line}"'}
    lines_df = table(
        LINES, [(*line_key, "dataset2", text) for line_key, text in texts.items()]
    )
    records_df = uploads.load_records(lines_df, CANDIDATES, f"{tmp_path}/quarantine")
    assert_rows(records_df.select("record_id", "age"), [(1, 1), (4, 1), (7, 1)])
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_no", "problem"
    )
    assert_rows(quarantine_df, [(3, "too_few_fields"), (8, "unclosed_quote")])


def test_error_message_lists_missing_columns(spark, data_dir):
    applications_df = read_table(spark, data_dir, "applications")
    with pytest.raises(ValueError, match="Missing columns .'university', 'gender'."):
        prepare(applications_df.drop("gender", "university"), APPLICATIONS)
    with pytest.raises(ValueError, match="Missing columns .'aplicant_name'."):
        drop_columns(applications_df, ["aplicant_name"])


def test_only_committed_versions_are_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.latest() is None
    with folder.write() as first_version:
        files.write_json(spark, f"{first_version.path}/value.json", "één")
    with pytest.raises(InterruptedError), folder.write() as aborted_version:
        files.write_json(spark, f"{aborted_version.path}/value.json", "half")
        raise InterruptedError
    assert files.read_json(spark, f"{folder.latest().path}/value.json") == "één"
    with folder.write("with-dashes") as second_version:
        pass
    assert folder.versions() == [first_version, second_version]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_scratch_path(spark, "anything").startswith(checkpoint_dir)


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
