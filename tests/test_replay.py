"""Replaying the whole request log equals applying it request by request."""

from __future__ import annotations

import os

import pytest

import model
from quizlake.operators.replay import apply_api_requests
from quizlake.sources.tables import read_requests, read_staged


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_matches_sequential_model(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    store, outcomes = apply_api_requests(read_requests(spark, base), read_staged(spark, base))
    exp_out, exp_store = model.replay(model.table(base, "api_requests"),
                                      model.table(base, "staged_records"))
    got = sorted((tuple(r) for r in outcomes.select(
        "seq", "position", "key", "status", "value").collect()), key=repr)
    assert got == sorted(exp_out, key=repr)
    got_store = {r["key"]: dict(r["fields"]) for r in store.collect()}
    assert len(got_store) == store.count()
    assert got_store == exp_store


def test_replay_with_hot_keys_matches_sequential_model(spark, data_dir, monkeypatch):
    """Forcing every repeated key through the split scan gives the same outcomes."""
    from quizlake.operators import replay

    monkeypatch.setattr(replay, "HOT_KEY_OPS", 1)
    base = os.path.join(data_dir, "odd")
    _, outcomes = apply_api_requests(read_requests(spark, base), read_staged(spark, base))
    exp_out, _ = model.replay(model.table(base, "api_requests"),
                              model.table(base, "staged_records"))
    got = sorted((tuple(r) for r in outcomes.select(
        "seq", "position", "key", "status", "value").collect()), key=repr)
    assert got == sorted(exp_out, key=repr)
