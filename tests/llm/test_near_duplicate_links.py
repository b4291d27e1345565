"""Links between sets that share coordinates by chance or in earnest, made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tarmac.llm import near_duplicates as nd


def frame(spark, posts):
    rows = [(k, p) for k, p in enumerate(posts.tolist())]
    return spark.createDataFrame(rows, "f1 bigint, posts array<bigint>")


@pytest.mark.parametrize("block", [4096, 100])
def test_chance_meetings_connect_nothing(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "MEETING_SETS", block)
    draw = np.random.default_rng(0)
    values = draw.integers(-1 << 63, 1 << 63 - 1, (nd.COORDINATES, 30))
    posts = np.stack([draw.choice(v, 3000) for v in values], 1)   # each value is shared by about 100 sets
    posts[500:520, :30] = posts[499, :30]                       # these agree in 30 coordinates or more
    found = {tuple(r) for r in nd.meetings(frame(spark, posts), 25).collect()}
    assert {f1 for f1, _ in found} == set(range(499, 520))
    joined = {r.root for r in nd.connected_sets(nd.meetings(frame(spark, posts), 25)).collect()}
    assert joined == {499}


def test_links_equal_those_of_all_pairs():
    draw = np.random.default_rng(1)
    group = np.sort(draw.integers(0, 40, 400))
    digests = draw.integers(0, 3, (400, 12))
    found = nd.agreeing(group, digests, 8)
    links = ((digests[:, None] == digests).sum(2) >= 8) & (group[:, None] == group)
    assert (found == nd.connected(links | np.eye(400, dtype=bool))).all()
    assert len(set(found)) < 400
