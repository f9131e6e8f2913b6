import pytest

from tests.support import timestamp_at, log_row, collect_rows, write_tables
from thermotrail import cli
from thermotrail.sources.tables import DEVICE_LOG


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def journey_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        devices=[log_row("van", 0, 20, (0, 0)), log_row("van", 3600, 25, (0, 1))],
    )


def test_job_accepts_parameters_as_cli_options(spark, run, journey_dir, tmp_path):
    path_args = [
        "--source",
        DEVICE_LOG.path_in(journey_dir),
        "--target",
        tmp_path / "hourly",
    ]
    run(
        "backfill-hourly",
        *path_args,
        "--start",
        "2024-02-26T01:00",
        "--end",
        "2024-02-27"
    )
    run("read-table", "--target", tmp_path / "hourly", "--save-to", tmp_path / "export")
    exported_df = spark.read.parquet(str(tmp_path / "export"))
    assert collect_rows(exported_df.select("hour", "max_temperature")) == [
        (timestamp_at(3600), 25)
    ]


@pytest.mark.parametrize("job", cli.JOBS)
def test_job_help_shows_docstring(run, capsys, job):
    with pytest.raises(SystemExit, match="0"):
        run(job.__name__.replace("_", "-"), "--help")
    assert job.__doc__.split()[0] in capsys.readouterr().out
