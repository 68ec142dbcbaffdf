import pytest

from tallyhouse.session import RUNTIME_DEFAULTS, apply_defaults
from tallyhouse.sources import scratch
from tallyhouse.sources.scratch import shared_folder


def test_apply_defaults_preserves_user_config(spark):
    session, (overridden_key, *other_keys) = spark.newSession(), RUNTIME_DEFAULTS
    session.conf.set(overridden_key, "false")
    apply_defaults(session)
    assert (
        session.conf.get(overridden_key) == "false" != RUNTIME_DEFAULTS[overridden_key]
    )
    assert all(session.conf.get(key) == RUNTIME_DEFAULTS[key] for key in other_keys)


def test_shared_folder_uses_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert shared_folder(spark).path == str(tmp_path)


def test_shared_folder_falls_back_to_local_dir_only_in_local_mode(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert shared_folder(spark).path.startswith("file:")
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(spark)
