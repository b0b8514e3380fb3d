"""Phrases against a plain count, on texts made up for the test."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from airlens.llm import phrases

KIND = "text string, lang string, phrase string, words int, a long"


def pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", x) for x in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def counted(texts):
    count = Counter()
    for text in texts:
        for words in pieces(text):
            count.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return count


def listed(texts, most):
    count = counted(texts)
    n = sum(v for k, v in count.items() if len(k) == 1)
    often, rows = {k: v for k, v in count.items() if v >= 10 and len(k) > 1}, []
    for phrase, a in often.items():
        inside = [v for k, v in often.items() if len(k) > len(phrase) and any(k[i : i + len(phrase)] == phrase for i in range(len(k)))]
        if any(100 * v >= 50 * a for v in inside):
            continue
        cuts = [(1_000_000 * a * a // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        rows.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
    return [(i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:most])]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Of", "the", "é", "a b", "new", "york", "city", "hall", "-", "x\\y", *(f"w{i}" for i in range(25))]
    often = ["new york", "New York city", "of the", "é é", "x\\y\t-"]
    def text():
        parts = [rng.choice(often) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 60))]
        return "".join(x + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?!"]) for x in parts)
    return [(text(), rng.choice(["en", "en", "de", None, "und", ""])) for _ in range(400)] + [(None, "en"), ("", "fr"), (" . \n", "fr"), ("one", "fr")]


def test_index_counts_all_phrases(texts):
    index = phrases.build_index(pa.array([t for t, _ in texts]))
    names = [None, *(x.decode() for x in index.words.to_pylist())]
    found = {tuple(names[i] for i in w): n for words, counts in phrases.phrase_intervals(index.before) for w, n in zip(words.tolist(), counts.tolist(), strict=True)}
    assert found == counted(t for t, _ in texts)


@pytest.mark.parametrize("most", [5, 2000])
def test_phrases(spark, texts, most):
    docs = spark.createDataFrame([(t, x, "p", 2, 3) for t, x in texts], KIND).repartition(3)
    found = {}
    for x in phrases.phrases(docs, most).orderBy("lang", "rank").collect():
        found.setdefault(x.lang, []).append((x["rank"], x.phrase, x.a, x.l, x.r, x.n, x.score))
    expected = {lang: listed([t for t, x in texts if (x if x is not None else "und") == lang], most) for lang in ("en", "de", "und", "", "fr")}
    assert found == {k: v for k, v in expected.items() if v} and len(found) == 4


def test_words_count_where_their_phrases_are_missing(spark):
    """The texts, made up for the test, have several indexes, and only one has the frequent phrase."""
    texts = ["new york city. " * 12, *(f"york {i}a. {i}b new. city" for i in range(20))]
    docs = spark.createDataFrame([(x, "en", "p", 2, 3) for x in texts], KIND).repartitionByRange(4, "text")
    found = phrases.phrases(docs).orderBy("rank").collect()
    assert [(x["rank"], x.phrase, x.a, x.l, x.r, x.n, x.score) for x in found] == listed(texts, 2000)
    assert [(x.phrase, x.l, x.r) for x in found] == [("new york city", 32, 12)]


def test_every_index_counts_a_word(spark):
    """Texts made up for the test: "york" is in a frequent phrase in the first part only."""
    texts = ["new york. " * 10, *(f"york {i}a" for i in range(30))]
    docs = spark.createDataFrame([(x, "en", "p", 2, 3) for x in texts], KIND).repartitionByRange(4, "text")
    assert {x.phrase: x["count"] for x in phrases.phrase_counts(docs).collect()} == {"": 80, "new": 10, "york": 40, "new york": 10}


def test_no_documents(spark):
    assert phrases.phrases(spark.createDataFrame([], KIND)).count() == 0
