import json
from pathlib import Path

import pytest

from ledgerhound import cli
from ledgerhound.settings import FeatureSettings
from tests.support import assert_matches_sql, read_csv_parts

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text("utf-8")
    assert [name for name in cli.JOBS if f"- `{name}`: " not in jobs_doc] == []


def test_options_are_passed_to_job(spark, tiny_dir, tmp_path):
    args = [
        "--data-dir",
        tiny_dir,
        "--output-dir",
        str(tmp_path),
        "--night-hours",
        "1",
        "2",
        "--risky-channels",
    ]
    assert cli.main(["features_from_saved_settings", *args]) == 0
    assert FeatureSettings.load(
        spark, f"{tmp_path}/settings/custom"
    ) == FeatureSettings((1, 2), ())


def test_result_option_writes_returned_dataframe(spark, tiny_dir, tmp_path):
    args = [
        "--data-dir",
        tiny_dir,
        "--files-per-batch",
        "1",
        "--result",
        f"{tmp_path}/result",
    ]
    assert cli.main(["stream_activity_bursts", *args]) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), tiny_dir, "activity_bursts"
    )


def test_csv_to_report_and_answer_sheet_end_to_end(tmp_path):
    csv_by_table = {
        "saved_risk": ",fraud_prob,is_fraud_predicted\nA1,0.9,0\nA2,3.0E-04,1\n",
        "watchlist": "CUST_ID,ACCT_NBR,DATA_DT\nC1,A1,20060\nC3,A3,20061\n",
        "answer_sheet": "ACCT_NBR,Y,分行.名稱\nA1,,台北\nA2,Y,台中\n",
    }
    for table, content in csv_by_table.items():
        path = tmp_path / f"{table}.csv"
        path.write_text(content, "big5")
        assert (
            cli.main(
                [
                    "load_extract",
                    "--csv-path",
                    str(path),
                    "--table",
                    table,
                    "--output-dir",
                    str(tmp_path),
                ]
            )
            == 0
        )
    for job in ("evaluation_report", "mark_answer_sheet"):
        assert (
            cli.main([job, "--data-dir", str(tmp_path), "--output-dir", str(tmp_path)])
            == 0
        )

    report = json.loads((tmp_path / "evaluation_results.json").read_text("utf-8"))
    assert list(report["confusion_matrix"].values()) == [1, 0, 1, 1]
    expected = [
        {"ACCT_NBR": "A1", "Y": "Y", "分行.名稱": "台北"},
        {"ACCT_NBR": "A2", "Y": "", "分行.名稱": "台中"},
    ]
    assert read_csv_parts(tmp_path / "answer_sheet_predicted") == expected
