"""Tests for the CLI and the example job files."""

from pathlib import Path

import pytest

from tailrace import cli
from tailrace.jobs import load_job
from tailrace.queries.steps import add_age_band
from tailrace.sinks.tables import TableUpsert
from tailrace.sinks.topics import FileTopics
from tests.support import values

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_example_jobs_run_in_sequence(spark, data_root, tmp_path):
    run_order = [
        "account_flow",
        "data_check",
        "router",
        "archive",
        "compact_archive",
        "backfill",
    ]
    assert sorted(run_order) == sorted(
        path.stem for path in EXAMPLES_DIR.glob("*.json")
    )
    for name in run_order:
        job_json = (EXAMPLES_DIR / f"{name}.json").read_text()
        job_file = tmp_path / f"{name}.json"
        job_file.write_text(
            job_json.replace('"data/', f'"{data_root}/sf0.001/').replace(
                '"work/', f'"{tmp_path}/'
            )
        )
        cli.main(["run", str(job_file)])

    accounts_df = TableUpsert(f"{tmp_path}/accounts", ["account_id"]).read(spark)
    assert set(values(accounts_df, "overdrawn <=> (balance < 0)")) == {True}
    summary = spark.read.parquet(f"{tmp_path}/account_check/summary").first()
    assert (
        summary.source_rows - summary.missing
        == summary.sink_rows - summary.unexpected
        > 0
    )
    assert set(
        values(FileTopics(f"{tmp_path}/topics").table(spark).read(), "topic")
    ) == {"pay_out"}
    assert (
        0
        < sum(values(spark.read.parquet(f"{tmp_path}/branch_balances"), "accounts"))
        <= accounts_df.count()
    )


def test_cli_lists_and_runs_queries(spark, data_root, home, capsys):
    cli.main(["list"])
    assert "top_documents: The largest loans" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "top_documents",
            str(data_root / "sf0.001"),
            "--output",
            f"{home}/top",
        ]
    )
    assert spark.read.parquet(f"{home}/top").count() == 50


def test_load_job_resolves_functions_and_environment_variables(monkeypatch):
    monkeypatch.setenv("JOB_HOME", "/shared/job")
    job = load_job(
        """{"$type": "BackfillJob", "home": {"$env": "JOB_HOME"}, "backfill": {
            "$type": "Backfill", "source": null, "sink": null,
            "steps": [{"$type": "Custom", "transform": {"$python": "tailrace.queries.steps:add_age_band"}}]}}"""
    )
    assert (job.home, job.backfill.steps[0].transform) == ("/shared/job", add_age_band)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [('{"$type": "Nonsense"}', "unknown"), ('{"flows": []}', "one job")],
)
def test_load_job_rejects_invalid_job_files(text, complaint):
    with pytest.raises(ValueError, match=complaint):
        load_job(text)
