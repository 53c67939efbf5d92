"""Tests for the Spark session setup that jobs rely on: registered views and the shared directory."""

import pytest

from musterbook import workspace
from musterbook.errors import SetupError
from musterbook.sources.tables import register_views


def test_register_views_replaces_existing_views(spark, tables):
    for links in ([(1, "u1")], [(2, "u2")]):
        register_views(spark, tables(org_link=links))
    assert spark.sql("SELECT * FROM org_link").collect() == [(2, "u2")]


def test_scratch_path_is_under_configured_checkpoint_dir(spark, monkeypatch):
    workspace.get_shared_folder(spark)
    monkeypatch.setattr(
        spark.conf, "get", {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    )
    assert workspace.new_scratch_path(spark, "report").startswith(
        "hdfs:///shared/report-"
    )


def test_cluster_without_checkpoint_dir_raises_setup_error(spark, monkeypatch):
    monkeypatch.setattr(workspace, "is_local", lambda _: False)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(SetupError, match="spark.checkpoint.dir"):
        workspace.new_scratch_path(spark, "any")
