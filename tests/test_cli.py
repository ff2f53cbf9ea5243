"""End-to-end CLI tests, from input files to reports, dashboard panels and a trained model."""

from skyfurrow.cli import main
from tests.test_known_answers import LOG


def test_list_prints_available_queries(capsys):
    assert main(["list"]) == 0
    assert "drone_leaderboard" in capsys.readouterr().out


def test_query_saves_result_as_parquet(spark, data_root, tmp_path):
    output_path = str(tmp_path / "saved")
    args = [
        "query",
        "fleet_kpis",
        "--data",
        str(data_root / "sf0.001"),
        "--save",
        output_path,
    ]
    assert main(args, spark) == 0
    assert spark.read.parquet(output_path).first().total_events > 0


def test_batch_exits_with_error_when_logs_are_missing(spark, tmp_path, capsys):
    assert (
        main(
            ["batch", "--logs", str(tmp_path / "none"), "--output", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert "Input not found" in capsys.readouterr().err


def test_builds_report_panels_and_model_from_logs(spark, workspace, tmp_path, capsys):
    log_path = tmp_path / "вылет 1.csv"
    log_path.write_text(LOG)
    output_dir = tmp_path / "my output"
    workspace_args = ["--output", str(output_dir), "--database", workspace.database]

    for mode_args in ([], ["--replace-all"]):
        assert (
            main(["batch", "--logs", str(log_path), *mode_args, *workspace_args], spark)
            == 0
        )
        report = (output_dir / "drone_report" / "drone_report.csv").read_text(
            "utf-8-sig"
        )
        assert report.splitlines()[1] == "1,Highly Effective,5,80.00,1"

    assert main(["dashboard", "--files", str(log_path), *workspace_args], spark) == 0
    assert (
        spark.table(f"{workspace.database}.dashboard_kpis").first().total_events == 15
    )
    assert spark.table(f"{workspace.database}.dashboard_report").count() == 8

    capsys.readouterr()
    assert main(["train", *workspace_args], spark) == 0
    assert (output_dir / "event_classifier" / "stages").is_dir()
    assert "4.5" in capsys.readouterr().out
