"""Fingerprints and their links against brute force, on texts made up for the test."""

import random
import re

import numpy as np
import pytest
import xxhash

from airlens.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_close_fingerprints_meet_at_an_anchor():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 64, 3000, np.uint64)
    b = a.copy()
    for _ in range(fingerprints.NEAR):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    met = np.zeros(len(a), bool)
    both = list(fingerprints.entries(np.r_[a, b]))
    for keys, prints, home in both:
        at_home = {(k, p) for k, p, h in zip(keys.tolist(), prints.tolist(), home.tolist(), strict=True) if h}
        copies = {}
        for k, p, h in zip(keys.tolist(), prints.tolist(), home.tolist(), strict=True):
            if not h:
                copies.setdefault(p, set()).add(k)
        homes = {p: k for k, p in at_home}
        met |= np.array([homes[x] in copies[y] for x, y in zip(a.tolist(), b.tolist(), strict=True)])
    assert met.all()


@pytest.mark.parametrize("block", [2, fingerprints.BLOCK])
def test_components_equal_brute_force(spark, block):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(1, 6))) for _ in range(500)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = text(900).split()
    near = [" ".join(base[:k] + ["x"] + base[k + 1 :]) for k in rng.sample(range(900), 60)]
    rows = [(i, t) for i, t in enumerate(near)] + [(100, None), (101, ""), (102, " \n\t"), (103, "One"), (104, "one"), (105, "a b\x0bC d"), (106, "A b c\nd")]
    rows += [(None, near[0]), (None, text(50)), (7, near[7]), (7, text(9))] + [(200 + i, text(rng.randint(1, 90))) for i in range(60)]
    prints = [plain_fingerprint(t) for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[a] = label[b] = min(label[a], label[b])
    least = {c: min((i for (i, _), x in zip(rows, label, strict=True) if x == c and i is not None), default=None) for c in label}
    docs = spark.createDataFrame([(i, t, "x", 3) for i, t in rows], "doc_id long, text string, fingerprint string, component long")
    found = fingerprints.with_fingerprints(docs, block).collect()
    assert sorted((str(x.doc_id), x.fingerprint % (1 << 64), str(x.component_id)) for x in found) == sorted(
        (str(i), p, str(least[c])) for (i, _), p, c in zip(rows, prints, label, strict=True))
    assert len({least[c] for c in label}) < 100


def test_no_documents(spark):
    assert fingerprints.with_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0
