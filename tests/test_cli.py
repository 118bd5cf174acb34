import pandas as pd
import pytest

from sparehouse import cli
from sparehouse.plans.catalog import JOBS
from tests.support import collect_as_text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_that_writes_tables_requires_output_dir(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["region_repair", small_dir])
    assert "--output-dir" in capsys.readouterr().err


def test_result_is_printed(spark, small_dir, output, capsys):
    cli.main(["region_repair", small_dir, "--output-dir", output.path, "--show", "60"])
    assert "Southwest" in capsys.readouterr().out
    assert output.stored("location_master").exists()


def test_result_is_saved_for_custom_as_of_date(spark, small_dir, tmp_path):
    cli.main(
        [
            "sku_week_calendar",
            small_dir,
            "--as-of",
            "2025-01-01",
            "--save",
            str(tmp_path / "result"),
        ]
    )
    calendar_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_as_text(calendar_df.selectExpr("max(week_ending) AS last")) == [
        "2024-12-28"
    ]


def test_report_with_custom_threshold_is_saved_as_csv(spark, small_dir, tmp_path):
    result_dir = tmp_path / "result"
    cli.main(
        [
            "fill_rate_by_category",
            small_dir,
            "--guardrail",
            "99.95",
            "--save",
            str(result_dir),
            "--format",
            "csv",
        ]
    )
    report = pd.concat(map(pd.read_csv, result_dir.glob("*.csv")))
    assert list(report[report.is_total].guardrail_status) == ["BELOW 99.95% guardrail"]


def test_spark_conf_requires_value(small_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["sku_pareto", small_dir, "--conf", "spark.sql.shuffle.partitions"])
    assert "KEY=VALUE" in capsys.readouterr().err


def test_every_job_is_documented(request):
    jobs_doc = (request.config.rootpath / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []
