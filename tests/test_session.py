from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.stated import REFERENCE_SQL
from tests.support import assert_matches_sql
from tillflow import session
from tillflow.plans import logs as log_plans
from tillflow.sources.files import spooled
from tillflow.streaming import logs


def test_materialize_uses_configured_checkpoint_dir(spark, tmp_path):
    stub_spark = SimpleNamespace(conf={"spark.checkpoint.dir": f"{tmp_path}/"})
    assert session.scratch_folder(stub_spark, "step").startswith(
        f"{tmp_path}/tillflow-step-"
    )

    files = session.materialize(spark.range(5), "step").inputFiles()
    assert files and all(
        session.scratch_root(spark).split(":")[-1] in uri for uri in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.invalid:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    stub_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.scratch_root(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_spooled_files_are_deleted_on_context_exit(spark):
    with spooled(spark.range(5)) as df:
        assert df.count() == 5
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_planner_defaults_do_not_override_user_config(spark):
    key = "spark.sql.files.openCostInBytes"
    with session.overridden(spark, {key: "8m"}):
        session.apply_planner_defaults(spark)
        assert spark.conf.get(key) == "8m"


def test_all_concurrent_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_stateful_batch_tolerates_cache_eviction(spark, odd_dir, monkeypatch):
    @contextmanager
    def cache_and_evict(df):
        with session.cached(df):
            yield df.unpersist(blocking=True).persist()

    monkeypatch.setattr(logs, "cached", cache_and_evict)
    plan = log_plans.log_split_job
    assert_matches_sql(plan(spark, odd_dir), REFERENCE_SQL[plan], odd_dir)
