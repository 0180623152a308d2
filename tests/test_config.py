"""Shared-folder resolution: from the session, never a made-up local folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from pulsekit.config import new_run_folder, shared_folder


def fake_session(conf_value, context_dir):
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default=None: conf_value),
        sparkContext=SimpleNamespace(getCheckpointDir=lambda: context_dir),
    )


def test_shared_folder_comes_from_the_session():
    assert shared_folder(fake_session("hdfs:///shared/", None)) == "hdfs:///shared"
    assert shared_folder(fake_session(None, "file:/mnt/ckpt/abc")) == "file:/mnt/ckpt/abc"


def test_missing_shared_folder_is_an_error():
    with pytest.raises(RuntimeError):
        shared_folder(fake_session(None, None))


def test_run_folders_are_fresh():
    session = fake_session("s3a://bucket/shared", None)
    first, second = new_run_folder(session, "job"), new_run_folder(session, "job")
    assert first != second and first.startswith("s3a://bucket/shared/pulsekit/job/")
