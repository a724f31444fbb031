import pytest

from hearthrisk.cli import main, build_jobs_parser
from hearthrisk.llm import queries
from hearthrisk.llm.commands import COMMANDS
from tests.llm.samples import has_same_rows


@pytest.fixture
def run(spark, small_dir, tmp_path):
    """Return a CLI runner that expands @ to the sample data directory and ~ to a temporary directory."""

    def run_command(command: str, session=spark):
        arguments = command.replace("@", small_dir).replace("~", str(tmp_path)).split()
        assert main(arguments, session, build_jobs_parser(COMMANDS, "corpus", "")) == 0

    return run_command


def test_encoded_shards_decode_to_filtered_texts(spark, run, tmp_path):
    run(
        "fit-quality --input-path @/documents.parquet --labels-path @/labels.parquet --model-path ~/model.json"
    )
    run(
        "filter-quality --input-path @/documents.parquet --model-path ~/model.json --output-path ~/good"
    )
    run(
        "decontaminate --input-path ~/good --benchmark-path @/benchmark.parquet --output-path ~/clean"
    )
    run(
        f"encode --input-path ~/clean --output-path ~/ids --rank-file {queries.RANK_FILE}"
    )
    run("shard --input-path ~/ids --output-path ~/shards --shards 3")
    run(
        f"decode --input-path ~/shards --output-path ~/bytes --rank-file {queries.RANK_FILE}"
    )
    clean_rows = (
        spark.read.parquet(f"{tmp_path}/clean").select("doc_id", "text").collect()
    )
    assert 100 < len(clean_rows) < 200
    assert has_same_rows(
        spark.read.parquet(f"{tmp_path}/bytes").selectExpr("doc_id", "string(decoded)"),
        clean_rows,
    )


def test_pseudonymize_requires_key_and_does_not_overwrite_output(spark, run):
    command = "pseudonymize --input-path @/documents.parquet --output-path ~/hidden"
    with pytest.raises(ValueError, match="secret key"):
        run(command)
    session_with_key = spark.newSession()
    session_with_key.conf.set(queries.PSEUDONYM_KEY_SETTING, "made up for the test")
    run(command, session_with_key)
    with pytest.raises(Exception, match="already exists"):
        run(command, session_with_key)
