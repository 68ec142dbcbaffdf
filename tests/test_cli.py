import shlex

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.cli.common import EXIT_BAD_DATA
from tallyhouse.sources.schemas import ORDER_UPDATES
from tests.helpers import collect_as_dict
from tests.marketplace import arrow_table, clean_tables, order, update, write_csv

COMMANDS = "land sync build refresh backfill rebuild-history sql report check freshness quarantine sample stream"


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str, expected_exit_code: int = 0) -> str:
        assert main(shlex.split(command_line), spark) == expected_exit_code
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_csv_to_reports(spark, run, tmp_path):
    source_dir = write_csv(tmp_path / "csv", clean_tables())
    root = tmp_path / "warehouse"
    warehouse_args = f"--warehouse {root} --prefix {tmp_path.name}_"

    assert "8 tables written" in run(
        f"land {warehouse_args} --source {source_dir} --bootstrap --date 2017-04-30"
    )
    assert "|orders|2017-04-30|2|" in run(
        f"sync {warehouse_args} --all --confirm 2017-04-30"
    ).replace(" ", "")
    build_output = run(
        f"build {warehouse_args} --as-of 2017-05-01 --seed {source_dir}/category_translation.csv"
    )
    assert build_output.count("passed") == 19
    run(
        f"refresh {warehouse_args} --source {source_dir} --date 2017-05-01 --checks skip"
    )

    assert "165.00" in run(
        f"sql 'SELECT max(gmv_cumulative) FROM mart_monthly_gmv' --data {root}"
    )
    assert run(f"check --data {root}").count("passed") == 37
    assert run(f"freshness --data {root} --as-of 2017-05-03").startswith("warn")
    assert run(f"freshness --data {root} --as-of 2017-06-01", EXIT_BAD_DATA).startswith(
        "error"
    )
    run(f"report customer_rfm --today 2017-05-11 --data {root} --output {tmp_path}/rfm")
    assert collect_as_dict(
        spark.read.parquet(f"{tmp_path}/rfm"), "customer_unique_id", "recency_days"
    ) == {"u1": 10}

    (tmp_path / "feeds/order_updates").mkdir(parents=True)
    cancellation = update(1, order("o2", "2017-04-30 10:00:00", "canceled"))
    pq.write_table(
        arrow_table([cancellation], ORDER_UPDATES),
        tmp_path / "feeds/order_updates/1.parquet",
    )
    run(
        f"stream fact_refresh {warehouse_args} --feeds {tmp_path}/feeds --state {tmp_path}/state"
    )
    assert "55.00" in run(f"sql 'SELECT sum(gmv) FROM fct_orders' --data {root}")

    invalid_dir = write_csv(
        tmp_path / "bad",
        {**clean_tables(), "orders": [order("o4", "2017-04-01", "mislaid")]},
    )
    report = run(
        f"backfill {warehouse_args} --source {invalid_dir} --start 2017-04-01 --end 2017-04-02",
        EXIT_BAD_DATA,
    )
    assert (
        "accepted_values on order_status: 1 failures" in report
        and "skipped  fct_orders" in report
    )


def test_trained_model_can_be_loaded_for_scoring(run, awkward_dir, tmp_path):
    path_args = f"--data {awkward_dir} --model {tmp_path}/model"
    assert "is_low_score" in run(f"train low_review --cutoff 2018-01-01 {path_args}")
    assert "area_under_roc" in next(tmp_path.glob("model/quality/*.json")).read_text()
    assert "low_score_probability" in run(
        f"score low_review --since 2018-03-01 {path_args}"
    )


@pytest.mark.parametrize(
    ("line", "shown"),
    [
        ("hit-rates --cutoff 2018-01-01 --top 1", "bestsellers: 0.25"),
        ("forecast --start 2018-04-01 --days 2", "2018-04-02"),
        ("sample --fraction 1 --output {folder}", "130 orders extracted"),
        ("quarantine --table order_reviews --output {folder}", "column_name"),
    ],
)
def test_commands_on_exports(run, awkward_dir, tmp_path, line, shown):
    assert shown in run(f"{line.format(folder=tmp_path / 'out')} --data {awkward_dir}")


@pytest.mark.parametrize(
    "line",
    [
        "",
        "land --warehouse w --source s",
        "land --warehouse w --source s --date 2017-02-30",
        "land --warehouse w --source s --bootstrap --through 2017-05-15",
        "refresh --warehouse w --source s",
        "backfill --warehouse w --source s --start 2017-05-02 --end 2017-05-01",
        "build --warehouse w",
        "freshness --data d --as-of 2018-01-01T00:00:00Z",
        "report customer_rfm --data d",
        "report daily_gmv --data d --today 2018-01-01",
    ],
)
def test_rejects_invalid_arguments(spark, line):
    with pytest.raises(SystemExit) as exc_info:
        main(shlex.split(line), spark)
    assert exc_info.value.code == 2


@pytest.mark.parametrize(
    "command", [*COMMANDS.split(), "forecast", "train", "score", "train clusters"]
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), "--help"])
    assert exc_info.value.code == 0 and capsys.readouterr().out.startswith(
        f"usage: tallyhouse {command}"
    )
