from pathlib import Path

import pytest

from fxlake import cli, schemas
from fxlake.plans.ingest import land
from fxlake.streaming.quotes import LatestQuotes
from tests.support import assert_rows, at, get_dataset_path, march, table
from tests.test_runs import RESPONSE_BODIES_BY_DAY, EXPECTED_FINAL_ROWS


def test_daily_run_loads_rates_and_publish_writes_csv(spark, lake, tmp_path, capsys):
    response_path = tmp_path / "answer.json"
    response_path.write_text(RESPONSE_BODIES_BY_DAY[14])
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    root_arg = f"--root={lake.root.path}"
    target_args = [f"--target=a={tmp_path}/rates", f"--target=b={jdbc_url}"]
    feed_arg = f"--feed=local={response_path.as_uri()}"
    assert (
        cli.main(
            ["daily-run", root_arg, "--run-date=2024-03-14", feed_arg, *target_args]
        )
        == 0
    )
    assert "2024-03-14 loaded: 1 quotes" in capsys.readouterr().out
    assert_rows(spark.read.jdbc(jdbc_url, '"rates"'), EXPECTED_FINAL_ROWS[1:])
    assert cli.main(["publish", root_arg, f"--out={tmp_path}/out"]) == 0
    published_csv = Path(tmp_path, "out", "rates_2024-03-14.csv").read_text()
    assert (
        published_csv
        == "date,base,currency,rate\n2024-03-14T00:00:00.000000Z,USD,EUR,5.0\n"
    )


def test_export_filters_run_dates_and_detects_superseded_rows_across_all_runs(
    spark, lake, tmp_path
):
    responses = [
        (day, march(day), "a", at(day), 200, body)
        for day, body in RESPONSE_BODIES_BY_DAY.items()
    ]
    land(table(schemas.RESPONSE_SCHEMA, responses), lake.raw)
    root_arg = f"--root={lake.root.path}"
    outcomes_path = f"{tmp_path}/fates"
    assert cli.main(["export", root_arg, "--first=2024-03-14"]) == 0
    assert (
        cli.main(["export", root_arg, "--last=2024-03-11", f"--fates={outcomes_path}"])
        == 0
    )
    assert_rows(
        lake.unfiltered.read().select("rate"), [("1",), ("2",), ("5",), ("na",)]
    )
    outcomes_df = spark.read.parquet(outcomes_path).select("fate", "superseded_by")
    assert_rows(outcomes_df, [("superseded", march(12))] * 2)


def test_invalid_root_raises_file_not_found(folder):
    with pytest.raises(FileNotFoundError, match="no zone"):
        cli.main(["validate", f"--root={folder.path}"])


def test_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "latest_rates" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "latest_rates",
            f"--data={get_dataset_path('sf0.001')}",
            f"--out={tmp_path}/out",
        ]
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_stream_processes_new_files_on_each_run(spark, folder):
    inbox_path = (folder / "inbox").path
    for hour in (1, 2):
        quote = (march(12), "a", at(12, hour), str(at(12, hour)), "A", "B", str(hour))
        table(schemas.RAW_QUOTE_SCHEMA, [quote]).write.mode("append").parquet(
            inbox_path
        )
        cli.main(
            [
                "stream",
                "latest_quotes",
                f"--root={folder.path}",
                f"--inbox={inbox_path}",
            ]
        )
        latest_df = LatestQuotes(folder / "live/latest_quotes/table").read()
        assert_rows(latest_df.select("rate"), [(hour,)])
