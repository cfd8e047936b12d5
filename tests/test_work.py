"""The shared work folder: names of sources, and clean-up of staged tables."""

from __future__ import annotations

import os

import pytest

from attrition.sources import work


def test_uris_name_the_same_source_from_any_folder(monkeypatch, scratch):
    before = work.source_tag("hdfs://store/tables"), work.source_tag("tables")
    monkeypatch.chdir(scratch)
    assert work.source_tag("hdfs://store/tables/") == before[0]
    assert work.source_tag("tables") != before[1]


def test_staged_tables_are_deleted(spark):
    kept = work.staged_paths()
    assert work.stage(spark.range(3)).count() == 3
    new = work.staged_paths() - kept
    assert len(new) == 1 and all(map(os.path.exists, new))
    assert work.drop_staged(keep=kept) == 1
    assert not any(map(os.path.exists, new))


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "yarn"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError):
        work.checkpoint_root(Session())
