from datetime import timedelta

import pytest

from tests.support import assert_matches_sql
from tillflow import cli, schemas
from tillflow.operators.keywords import top_daily_keywords
from tillflow.plans import dashboard_sql, search_sql, trade_sql
from tillflow.sources.day_table import DayTable
from tillflow.sources.snapshots import read_snapshot
from tillflow.sources.topics import read_topic

REPLAY_ARGS = "--mode final --keep-late --state-partitions 2 --no-state-on-disk"


@pytest.fixture
def command(spark):
    return lambda command_line: cli.main(command_line.split(), spark)


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for group, (_, functions) in cli.COMMAND_GROUPS.items():
        for function in functions:
            with pytest.raises(SystemExit) as exc_info:
                parser.parse_args(
                    [group, function.__name__.replace("_", "-"), "--help"]
                )
            assert exc_info.value.code == 0
    assert "--checkpoint" in capsys.readouterr().out


def test_parse_duration():
    assert cli.parse_duration("-5s") == timedelta(seconds=-5)
    assert cli.parse_duration("250ms") == timedelta(milliseconds=250)
    with pytest.raises(ValueError):
        cli.parse_duration("5")


def test_invalid_value_error_includes_option_name(command):
    with pytest.raises(SystemExit, match="--trigger: 'soon' is not a duration"):
        command("job count-tokens --pages a --table b --checkpoint c --trigger soon")


def test_job_accepts_paths_and_parameters(spark, command, odd_dir, tmp_path):
    command(
        f"backfill seed-dimension-store --tables {odd_dir} --store {tmp_path}/store"
    )
    command(
        f"job widen-orders --orders {odd_dir}/order_info.parquet "
        f"--details {odd_dir}/order_detail.parquet --dimensions {tmp_path}/store "
        f"--wide-orders json:{tmp_path}/wide --checkpoint {tmp_path}/checkpoint "
        f"--bounds=-5s,5s --as-of 2024-03-11 {REPLAY_ARGS}"
    )
    wide_orders_df = read_topic(spark, f"json:{tmp_path}/wide", schemas.ORDER_WIDE)
    assert_matches_sql(wide_orders_df, trade_sql.WIDE_ORDERS, odd_dir)


def test_single_command_runs_search_pipeline(spark, command, odd_dir, tmp_path):
    command(
        f"job search-chain --raw-log {odd_dir}/log_lines.parquet --folder {tmp_path} "
        f"--dictionary {odd_dir}/search_words.parquet --checkpoint {tmp_path}/checkpoint {REPLAY_ARGS}"
    )
    ranked_df = top_daily_keywords(
        DayTable(spark, f"{tmp_path}/summaries/keyword_stats").read(), 20
    )
    keywords_df = ranked_df.select("dt", "place", "keyword", "search_ct", "score")
    assert_matches_sql(keywords_df, search_sql.DAILY_TOP_WORDS, odd_dir)


def test_dashboard_reads_backfilled_stats(spark, command, odd_dir, tmp_path):
    command(f"backfill store-product-stats --tables {odd_dir} --table {tmp_path}/stats")
    command(
        f"dashboard top-spus --product-stats {tmp_path}/stats --day 20240308 "
        f"--save-to {tmp_path}/answer"
    )
    assert_matches_sql(
        read_snapshot(spark, f"{tmp_path}/answer"), dashboard_sql.TOP_PRODUCTS, odd_dir
    )
