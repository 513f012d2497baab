"""Tests for the CLI, session configuration and storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reportloom import Store, cli, session
from reportloom.folders import HadoopFolder
from tests.compare import collect_sorted_rows


def test_job_parameters_map_to_cli_options(spark, sample, tmp_path, capsys):
    sample.run("cash_inflow", {}, subsidiary="0")
    sample.run("cash_inflow", {})
    sample.run("partners")
    job_args = ["--reports", "cash_inflow", "partners", "--subsidiary", "0"]
    output_args = ["--out-dir", f"{tmp_path}/out", "--result-dir", f"{tmp_path}/result"]
    cli.main(["refresh_all_reports", sample.save(tmp_path), *job_args, *output_args])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result"), "run_id", "success"
    ) == [(1, True), (3, False)]
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out").read("errors"), "run_id"
    ) == [(3,)]
    cli.main(["read_output", f"{tmp_path}/out", "errors"])
    assert "missing_page" in capsys.readouterr().out


def test_help_lists_batch_and_streaming_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in [*cli.discover_batch_jobs(), "stream_assemble_runs"]
    )


def test_every_batch_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [
        name for name in cli.discover_batch_jobs() if f"**`{name}`**" not in guide
    ] == []


def test_configure_preserves_user_settings(spark, with_settings):
    with_settings({"spark.sql.files.openCostInBytes": "7m"})
    session.configure(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "7m"


def test_scratch_table_is_removed_on_job_failure(spark):
    with pytest.raises(RuntimeError, match="stopped"), session.scratch_table(
        spark.range(3)
    ) as scratch_df:
        (file_uri, *_), rows = scratch_df.inputFiles(), collect_sorted_rows(scratch_df)
        raise RuntimeError("stopped by the test")
    assert rows == [(0,), (1,), (2,)]
    assert not Path(file_uri.removeprefix("file:")).parent.exists()


def test_temporary_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), HadoopFolder(spark, str(tmp_path)).temporary():
        pass
    assert tmp_path.exists()


def fake_cluster_session(conf):
    sc = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_uses_shared_checkpoint_dir_without_local_fallback():
    assert (
        session.shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(fake_cluster_session({}))
