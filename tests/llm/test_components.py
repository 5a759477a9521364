"""Connected components against a union of sets, on links that the test draws."""

from __future__ import annotations

import random

import pytest

from tripmetrics.llm.components import connected_components


def _by_hand(links):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in parent if top(x) != x}


_draw = random.Random(1)


@pytest.mark.parametrize("links", [
    [(_draw.randrange(300), _draw.randrange(300)) for _ in range(250)],
    [(i, i + 1) for i in range(60)],
    [(i, 0) for i in range(40)] + [(7, 0)],
    [],
], ids=["drawn", "path", "star", "none"])
def test_components_are_those_of_the_links(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == _by_hand(links)
