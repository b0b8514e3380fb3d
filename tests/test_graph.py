"""Connected components against a plain search."""

import random

from airlens.operators.graph import components


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    links += [(rng.randint(400, 480), rng.randint(400, 480)) for _ in range(40)] + links[:5]
    rng.shuffle(links)
    label = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in label:
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(label) and {x.node: x.component for x in found} == label
