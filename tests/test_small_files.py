"""Tests that small input files are packed into few read tasks and that each report group is written as one file."""

from hearthrisk.sources import sinks
from hearthrisk.streaming import scheduled_scoring


def test_small_files_are_packed_into_few_partitions(
    spark, models_path, tmp_path, monkeypatch
):
    session = spark.newSession()
    inbox = tmp_path / "inbox"
    partition_counts = []
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    parallelism = session.sparkContext.defaultParallelism
    inbox.mkdir()
    for i in range(10 * parallelism):
        (inbox / f"{i}.csv").write_text(f"loan_id\nL{i}\n")

    def record_partition_count(_, paths, *__) -> None:
        partition_counts.append(session.read.text(paths).rdd.getNumPartitions())

    monkeypatch.setattr(scheduled_scoring, "_score_files", record_partition_count)
    scheduled_scoring.run_inbox_scoring(
        session, str(inbox), f"{tmp_path}/output", models_path
    )
    assert len(partition_counts) == 1 and partition_counts[0] <= 2 * parallelism
    assert session.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_writes_one_file_per_group_on_default_hadoop_file_system(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("fs.file.impl", "org.apache.hadoop.fs.LocalFileSystem")
    session.conf.set("fs.file.impl.disable.cache", True)
    monkeypatch.setattr(sinks, "hadoop_setting", lambda *_: None, raising=False)
    for start_id in (0, 1):
        sinks.write_reports(
            session.range(start_id, 3), str(tmp_path), key="id", folder="run"
        )
    assert sorted(file.parent.name for file in tmp_path.glob("run=*/*")) == [
        "run=0",
        "run=1",
        "run=2",
    ]
