"""Shared-storage helpers read the session's checkpoint folder and hand out fresh folders."""

from playstar.session import build_session, checkpoint_root, fresh_dir


def test_checkpoint_root_comes_from_the_session(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir")
    assert configured.rstrip("/").split(":")[-1] in root
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_build_session_reuses_the_running_session(spark):
    assert build_session() is spark
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
