"""Tests for the shared folder, lineage truncation and concurrent steps."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starhaul import session


def fake_session(master, shared_dir=None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={session.SHARED_FOLDER_SETTING: shared_dir}
    )


def test_cluster_uses_configured_shared_folder():
    spark = fake_session("yarn", "hdfs:///shared/")
    assert session.new_work_folder(spark, "trial").startswith("hdfs:///shared/trial-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.shared_folder(fake_session("spark://master:7077"))


def test_local_mode_creates_and_reuses_temp_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = fake_session("local[2]")
    shared_dir = session.shared_folder(spark)
    assert Path(shared_dir).parent == tmp_path
    assert session.shared_folder(spark) == shared_dir


@pytest.mark.parametrize("cut", [session.checkpoint, session.work_table])
def test_lineage_truncation_materializes_nondeterministic_rows(spark, cut):
    df = cut(
        spark.range(20).selectExpr("reflect('java.util.UUID', 'randomUUID') AS value")
    )
    assert sorted(df.select("value").collect()) == sorted(df.filter("true").collect())


def test_work_tables_are_written_to_shared_folder(spark):
    shared_dir = urlparse(session.shared_folder(spark)).path
    assert all(
        urlparse(uri).path.startswith(shared_dir)
        for uri in session.work_table(spark.range(3)).inputFiles()
    )


def test_concurrent_steps_all_finish_before_failure_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_together(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]


def test_overridden_settings_are_restored(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.overridden(
        spark, {"spark.sql.shuffle.partitions": "3", unset_key: "5"}
    ):
        assert session.shuffle_partitions(spark) == 3
    assert session.shuffle_partitions(spark) == 8
    assert spark.conf.get(unset_key, None) is None
