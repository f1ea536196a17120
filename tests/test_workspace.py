import pytest

from fxlake import workspace
from fxlake.session import configure, object_store_settings
from tests.support import session_settings


@pytest.fixture
def shared_folder(spark, monkeypatch):
    """Lets a test choose what the session reports as ``spark.checkpoint.dir``."""

    def stub_checkpoint_dir(path):
        monkeypatch.setattr(
            type(spark.conf), "get", lambda self, key, default=None: path
        )
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)

    return stub_checkpoint_dir


def test_iteration_checkpoint_keeps_one_version_in_checkpoint_dir(
    spark, shared_folder, folder
):
    shared_folder(folder.path)
    checkpoint = workspace.IterationCheckpoint()
    df = spark.range(3)
    for _ in range(3):
        df = checkpoint.save(df.union(df))
    assert df.count() == 24
    assert len(list(folder.names())) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster(
    spark, shared_folder, monkeypatch
):
    shared_folder(None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_scratch_folder(spark, "anything")


def test_configure_enforces_utc_but_preserves_shuffle_partitions(spark):
    overrides = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, overrides):
        assert [configure(spark).conf.get(key) for key in overrides] == ["UTC", "3"]


def test_object_store_settings():
    assert object_store_settings("http://store.example:9000") == {
        "spark.hadoop.fs.s3a.endpoint": "http://store.example:9000",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
