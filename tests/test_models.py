"""Graph components against union-find, the Rasch fit against a NumPy fit, and the learned
models against held-out data."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pytest

import model
from quizlake.operators import graph
from quizlake.sources.tables import read_answers_table


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_components_match_union_find(spark, base, scratch_dir):
    got = {r["usuario"]: r["component"] for r in graph.answer_graph_components(
        read_answers_table(spark, base), scratch_dir).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = [r for r in model.table(base, "quiz_answers")
            if r["usuario"] is not None and r["question_id"] is not None]
    for r in rows:
        a, b = find(("u", r["usuario"])), find(("q", r["question_id"]))
        if a != b:
            parent[a] = b
    smallest = {}
    for r in rows:
        root = find(("q", r["question_id"]))
        smallest[root] = min(smallest.get(root, r["question_id"]), r["question_id"])
    expected = {r["usuario"]: smallest[find(("u", r["usuario"]))] for r in rows}
    for r in model.table(base, "quiz_answers"):
        if r["usuario"] is not None and r["usuario"] not in expected:
            expected[r["usuario"]] = None
    assert got == expected
