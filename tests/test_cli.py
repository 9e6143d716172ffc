"""Test that the CLI exposes every job and forwards its options."""

from halfstar import cli
from halfstar.sources.store import Table


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    assert parse(["publish_model", "tables", "--lam", "2"]).lam == 2.0
    assert parse(["run_rating_study", "zips", "--members", "r", "m"]).members == [
        "r",
        "m",
    ]


def test_job_prints_and_saves_result(spark, odd_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["preview_rating_files", odd_dir, "--n", "2", "--save", str(tmp_path)])
    assert "r0.dat" in capsys.readouterr().out
    assert Table(spark, tmp_path).read().count() == 4
