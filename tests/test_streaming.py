"""Tests for exactly-once table writes and streaming job recovery from mid-batch failures."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, spark_partition_id, udf

from evenhand.operators.joins import kept_for_joins
from evenhand.operators.scores import RECORD_KEY
from evenhand.queries import evaluation_sql, streaming, streaming_sql
from evenhand.queries.inputs import all_labels
from evenhand.sources import files
from evenhand.sources.tables import SCORES_SCHEMA, read_table
from evenhand.streaming.impact import CompanyImpactMonitor
from evenhand.streaming.scores import FairnessMonitor
from evenhand.streaming.tables import BatchTable, KeyedTable
from evenhand.streaming.uploads import UploadLoader
from tests.compare import assert_rows, assert_same_table, run_sql

SCHEMA = "key string, value int"


def test_append_is_idempotent_on_batch_replay(spark, table, tmp_path):
    sink = BatchTable(spark, str(tmp_path), SCHEMA)
    assert_rows(sink.read(), [])
    for batch_id in (0, 1, 1):
        sink.append(table(SCHEMA, [("a", batch_id)]), batch_id)
    assert_rows(sink.read(), [("a", 0), ("a", 1)])
    assert_rows(sink.read(before=1), [("a", 0)])


def test_upserts_keep_latest_row_per_key_after_compaction(spark, table, tmp_path):
    sink = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=5)
    batches = [[("a", 9), (None, 9)], [("b", 5)], [("a", 3)], [(None, 1)], [("c", 2)]]
    for batch_id, rows in enumerate(batches):
        sink.append(table(SCHEMA, rows), batch_id)
    assert_rows(sink.read(), [("a", 3), ("b", 5), ("c", 2), (None, 1)])
    assert_rows(
        sink.look_up(table(SCHEMA, [(None, 0), ("c", 0)]), before=3), [(None, 9)]
    )
    assert len({path.rsplit("/", 1)[0] for path in sink.read().inputFiles()}) == 1


def test_late_arriving_row_does_not_overwrite_newer_row(spark, table, tmp_path):
    sink = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], recency=["value"], fan_in=2
    )
    for batch_id, value in enumerate([5, 7, 6]):
        sink.append(table(SCHEMA, [("a", value)]), batch_id)
    assert_rows(sink.read(), [("a", 7)])


def test_lookup_prunes_partitions_by_key(spark, tmp_path):
    sink = KeyedTable(
        spark, str(tmp_path), "id long", ["id"], partition=expr("id DIV 10")
    )
    sink.append(spark.range(50), 0)
    matched_df = sink.look_up(spark.range(3, 100, 42))
    assert_rows(matched_df, [(3,), (45,)])
    assert {path.split("/")[-2] for path in matched_df.inputFiles()} == {
        "partition=0",
        "partition=4",
    }


def test_compaction_bounds_directory_count_and_preserves_prior_run_files(
    spark, table, tmp_path
):
    BatchTable(spark, str(tmp_path), SCHEMA).append(table(SCHEMA, [("a", 0)]), 0)
    prior_run_paths = set(tmp_path.rglob("*"))
    sink = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_id in range(1, 100):
        sink.append(table(SCHEMA, [("a", batch_id)]), batch_id)
        assert len(list(tmp_path.glob("0*"))) <= 22
        assert len(list(tmp_path.glob("_committed/0*"))) <= 9
    assert_rows(sink.read(), [("a", batch_id) for batch_id in range(100)])
    assert prior_run_paths < set(tmp_path.rglob("*"))


@pytest.mark.parametrize("marker_is_written", [False, True])
@pytest.mark.parametrize(
    ("kind", "log", "crashes_in", "statement"),
    [
        (
            CompanyImpactMonitor,
            "applications",
            "report",
            streaming_sql.MONTHLY_COMPANY_IMPACT,
        ),
        (UploadLoader, "csv_lines", "dataset2", streaming_sql.LOADED_FILE_COUNTS),
        (FairnessMonitor, "model_scores", "scores", evaluation_sql.FAIRNESS_REPORT),
    ],
    ids=["impact", "uploads", "fairness"],
)
def test_output_is_exactly_once_after_crash_during_commit(
    spark,
    odd_dir,
    tmp_path,
    monkeypatch,
    kind,
    log,
    crashes_in,
    statement,
    marker_is_written,
):
    read_table(spark, odd_dir, log).repartition(3).write.parquet(f"{tmp_path}/inbox")
    job_args = [all_labels(spark, odd_dir), 1000] if kind is FairnessMonitor else []
    original_write_text = files.write_text

    def crash_in_second_batch(session, path, text):
        should_crash = f"/{crashes_in}/_committed/00000001-" in path
        if marker_is_written or not should_crash:
            original_write_text(session, path, text)
        if should_crash:
            raise InterruptedError

    def run_job():
        job = kind(spark, f"{tmp_path}/output", *job_args)
        job.start(
            f"{tmp_path}/inbox", files_per_batch=1, until_idle=True
        ).awaitTermination()
        return job.result()

    monkeypatch.setattr(files, "write_text", crash_in_second_batch)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_job()
    monkeypatch.undo()
    assert_same_table(run_job().toArrow(), run_sql(odd_dir, statement))


def test_replay_scans_labels_once_and_releases_cache(spark, odd_dir, monkeypatch):
    labels_df = all_labels(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    instrumented_df = labels_df.filter(count_row.asNondeterministic()("record_id"))
    monkeypatch.setattr(streaming, "all_labels", lambda *_: instrumented_df)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    report = streaming.stream_fairness_report(spark, odd_dir).toArrow()
    assert_same_table(report, run_sql(odd_dir, evaluation_sql.FAIRNESS_REPORT))
    assert rows_read.value == labels_df.count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_join_does_not_reshuffle_persisted_records(spark):
    with kept_for_joins(spark.range(1000), ["id"]) as persisted_df:
        tagged_df = persisted_df.withColumn("task", spark_partition_id())
        joined_df = spark.range(0, 2000, 100).join(tagged_df, "id", "left")
        assert len(joined_df.collect()) == 20
        assert joined_df.filter(col("task") != spark_partition_id()).isEmpty()
        assert (
            "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_score_batches_are_scanned_once_with_duplicate_late_or_null_data(
    spark, table, tmp_path
):
    def make_score(score_id, record_id, probability, day, model="m"):
        return (
            score_id,
            "d",
            model,
            record_id,
            probability,
            datetime(2024, 1, day, tzinfo=UTC),
        )

    duplicate = make_score(1, 1, 0.9, 2)
    unmatched = make_score(4, 9, 0.9, 2)
    null_key = make_score(5, None, 0.9, 2)
    late = make_score(6, 1, 0.1, 1)
    null_score = make_score(7, 3, None, 3)
    null_model = make_score(8, 1, 0.9, 2, None)
    batches = [
        [
            duplicate,
            duplicate,
            make_score(2, 2, 0.9, 2),
            make_score(3, 3, 0.9, 2),
            unmatched,
            null_key,
            null_model,
        ],
        [],
        [duplicate, late, null_score, null_key, null_model, make_score(9, 2, 0.1, 2)],
    ]
    for batch_id, rows in enumerate(batches):
        table(SCORES_SCHEMA, rows).coalesce(1).write.parquet(
            f"{tmp_path}/inbox/{batch_id}"
        )
    labels = [
        ("d", 1, 0, 1),
        ("d", 2, 1, 1),
        ("d", 2, 1, 1),
        ("d", 3, None, 0),
        ("d", None, 0, 1),
    ]
    labels_df = table("dataset string, record_id long, gender int, outcome int", labels)
    with kept_for_joins(labels_df, RECORD_KEY) as persisted_df:
        job = FairnessMonitor(spark, f"{tmp_path}/output", persisted_df)
        query = job.start(f"{tmp_path}/inbox", files_per_batch=1, until_idle=True)
        query.awaitTermination()
    assert_rows(
        job.result(), [("d", "m", 2, 1.0, 1.0, 0.0), ("d", None, 1, None, None, None)]
    )
    assert [progress.numInputRows for progress in query.recentProgress] == list(
        map(len, batches)
    )
