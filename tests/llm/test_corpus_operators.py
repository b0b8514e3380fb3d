"""Corpus operators against brute force, on small made-up texts with nulls, empty and
repeated rows, and columns whose names clash."""

import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from airlens.llm import (
    contamination, gru, main_text, near_duplicates, neighbours, repeated_passages, source_mix, token_archive, toxicity,
    url_filter, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node long, score double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 0, 7, 0.5) for i, t, s in rows], DOCS)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = text(300)
    words = base.split()
    near = [" ".join(words[:k] + ["x"] + words[k + 1 :]) for k in (20, 90, 200)]
    shared = text(130)
    rows = [(1, base, "b"), (2, base, "a"), (3, near[0], "a"), (4, near[1], "é"), (5, near[2].upper(), None), (6, None, "a"),
            (7, "", "b"), (8, " \n", None), (9, "One", "a"), (10, "one", "a"), (11, text(50) + " " + shared, "b"),
            (12, shared + " " + text(400), "a"), (None, text(60), None), (13, text(40), "b"), (13, text(40), "b"), (14, "q" * 900, "b")]
    return rows + [(20 + i, text(rng.randint(1, 200)), rng.choice("abc")) for i in range(30)]


@pytest.mark.parametrize("similarity", [80, 85])
def test_near_duplicates(spark, corpus, similarity):
    # 10 of 110 shingles differ on each side: a similarity of 0.83.
    copied = corpus[11][1].split()[200:314]
    corpus = [*corpus, (60, " ".join(copied), "a"), (61, " ".join([*copied[:30], "x", *copied[31:80], "x", *copied[81:]]), "a")]
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    words = [WORD.findall(lower(t)) for _, t, _ in corpus]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    component = list(range(len(sets)))
    for _ in sets:
        for a in range(len(sets)):
            for b in range(len(sets)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    ids = [i for i, _, _ in corpus]
    smallest = {c: min((ids[i] for i in range(len(ids)) if component[i] == c and ids[i] is not None), default=None) for c in component}
    expected = sorted((str(i), len(s), str(smallest[c])) for i, s, c in zip(ids, sets, component, strict=True))
    found = near_duplicates.near_duplicates(frame(spark, corpus), similarity).collect()
    assert sorted((str(x.doc_id), x.n_shingles, str(x.component_id)) for x in found) == expected
    assert (component[-1] == component[-2]) == (similarity == 80)
    kept = near_duplicates.without_near_duplicates(frame(spark, corpus), similarity)
    assert kept.columns == frame(spark, corpus).columns and kept.count() == len(set(component))


def test_differing_parity_bits_never_outnumber_differing_shingles():
    rng = np.random.default_rng(5)
    for size in (1, 7, 40, 300, 5000):
        shingles = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64)
        for changed in {0, size // 12, size // 5, size}:
            a, b = near_duplicates.parity_bits(shingles[:size]), near_duplicates.parity_bits(shingles[changed : size + changed])
            assert np.bitwise_count(a ^ b).sum() <= 2 * changed


def test_the_outermost_documents_of_large_blocks_are_compared():
    n = 2 * near_duplicates.BLOCK + 50
    sketches = np.random.default_rng(2).integers(0, 1 << 32, (n, near_duplicates.MINHASHES + near_duplicates.PARITY + 1)).astype(np.uint32)
    sketches[:, -1] = 100
    sketches[-1] = sketches[0]
    # All but the last document are in one component already.
    rows = pa.table({"key": np.zeros(n, int), "left": np.zeros(n, int), "right": np.ones(n, int), "block": np.arange(n) % 2, "node": np.arange(n),
                     "component": np.arange(n) // (n - 1), "sketch": [x.tobytes() for x in sketches]})
    found = pa.Table.from_batches(near_duplicates._meeting(iter(rows.to_batches()), None, 85))
    assert found.to_pylist() == [{"a": 0, "b": n - 1}]


@pytest.mark.parametrize("group", [1, repeated_passages.GROUP])
def test_repeated_passages(spark, corpus, group):
    n, seen = repeated_passages.PASSAGE, {}
    texts = [(t or "").encode() for _, t, _ in corpus]
    for text in texts:
        for i in range(len(text) - n + 1):
            seen[text[i : i + n]] = seen.get(text[i : i + n], 0) + 1
    expected = []
    for (i, _, _), text in zip(corpus, texts, strict=True):
        hit = np.zeros(len(text), bool)
        for k in range(len(text) - n + 1):
            if seen[text[k : k + n]] > 1:
                hit[k : k + n] = True
        expected.append((str(i), len(text), hashlib.sha256(np.frombuffer(text, np.uint8)[~hit].tobytes()).hexdigest()))
    found = repeated_passages.without_repeats(frame(spark, corpus), group).collect()
    assert sorted((str(x.doc_id), x.n_bytes, x.kept_sha256) for x in found) == sorted(expected)


def test_sorted_columns():
    rows = np.random.default_rng(0).integers(0, 3, (60, 12)).astype(np.uint8)
    for column, order, equal in repeated_passages.sorted_columns(np.ascontiguousarray(rows.T)):
        suffixes = [bytes(rows[i, column:]) for i in order]
        assert suffixes == sorted(suffixes)
        for a, b, end in zip(suffixes, suffixes[1:], equal[1:], strict=False):
            assert len(os.path.commonprefix([a, b])) == end - column


def test_contamination(spark, corpus):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tests = [(1, " ".join(corpus[0][1].split()[40:60])), (2, "one"), (3, None), (4, ""), (None, corpus[12][1]), (2, "one")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    expected = []
    for i, text, _ in corpus:
        words, hit, items = split(text), set(), set()
        for item, test in tests:
            test = split(test)
            for window in {tuple(test[k : k + 13]) for k in range(max(1, len(test) - 12)) if test}:
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        items |= {str(item)} if item is not None else set()
        expected.append((str(i), len(words), len(hit), sorted(items)))
    found = contamination.with_matches(frame(spark, corpus), spark.createDataFrame(tests, "item_id long, text string"))
    found = found.select("doc_id", f"{contamination.FOUND}.*", contamination.matched_words().alias("hit")).collect()
    assert sorted((str(x.doc_id), x.n_words, x.hit, x["items"]) for x in found) == sorted(expected)


def test_tokens_round_trip(spark, corpus):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    corpus = [*corpus, (90, "It's  fine.<|endoftext|> Wait..., NO! x,y., 12.5, " + "supercalifragilistic" * 9, "a")]
    ids = lambda t: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, token_archive.END]
    shards = token_archive.write_tokens(frame(spark, corpus), path)
    found = {}
    for row in shards.collect():
        shard, at = token_archive.Shard(row.asDict()), 0
        for doc_id, size in zip(row.doc_ids, row.sizes, strict=True):
            found.setdefault(doc_id, []).append(shard.ids(at, at + size).tolist())
            at += size
    for i, text, _ in corpus:
        assert ids(text) in found[i]
    places = token_archive.read_tokens(shards).orderBy("start").collect()
    assert [x.start for x in places] == np.cumsum([0, *(x.n_tokens for x in places)])[:-1].tolist()
    assert [x.doc_id or 0 for x in places] == sorted(i or 0 for i, _, _ in corpus)


def test_words_in_lines_are_encoded_as_alone():
    encoder = token_archive.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["İstanbul", "straße", "don't", "x1", "漢字", "ǅ", "ªº", "\u0301a", "e\u0301", "\0", "ﬁn", "ʰ", "<|endoftext|>", "a-b", "ก็", "한국"]
    words = [w for k in range(40) for w in (*odd, *("word" + "ab"[k % 2] * k for _ in range(9)))]
    for some in (words, odd[:1], []):
        ids, counts = encoder.encode_words(some)
        alone = [encoder.tokenizer.encode(w, add_special_tokens=False).ids for w in some]
        assert counts.tolist() == [len(x) for x in alone] and ids.tolist() == [i for x in alone for i in x]


def test_compress_round_trip():
    ids = np.random.default_rng(1).zipf(1.5, 50_000).clip(0, 900).astype(np.uint32)
    symbols, rules, firsts = token_archive.compress(ids)
    assert len(symbols) < len(ids) and (token_archive.expand(symbols, rules, firsts) == ids).all()
    assert token_archive.expansion_lengths(rules, firsts).min() >= 2


def test_source_mix(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "b", "c", None])) for i in range(2500)] + [(None, None, "d")]
    first, again = (source_mix.mixed(frame(spark, x)).collect() for x in (rows, rows[::-1]))
    key = lambda x: (x.doc_id or -1, x.size, x.taken)
    assert sorted(map(key, first)) == sorted(map(key, again))
    source, taken, target = {i: s for i, _, s in rows}, {}, {}
    for x in first:
        assert x.taken <= 3 * x.size
        taken[source[x.doc_id]] = taken.get(source[x.doc_id], 0) + x.taken
        target[source[x.doc_id]] = x.target
    assert sum(target.values()) == pytest.approx(sum(x.size for x in first))
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)


def test_url_filter(spark):
    urls = ["http://A.example.NET/en/x?q", "https://net", "http://x.org/fr/", "://example.com/de/#a", None, "no scheme", "http://example.com/d", "ftp://net/"]
    rules = spark.createDataFrame(url_filter.RULES, "verdict string, host string, path string")
    found = url_filter.judged(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {x.url: (x.host, x.path, x.rule, x.verdict) for x in found} == {
        urls[0]: ("a.example.net", "/en/x", "example.net/en/", "allow"), urls[1]: ("net", "", None, "allow"),
        urls[2]: ("x.org", "/fr/", "org/fr/", "allow"), urls[3]: ("example.com", "/de/", "example.com/de/", "block"),
        None: ("", "", None, "allow"), urls[5]: ("", "", None, "allow"), urls[6]: ("example.com", "/d", None, "allow"),
        urls[7]: ("net", "/", "net/", "block")}


def test_neighbours_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (None, [1.0] * 16), (5003, [1.0] * 3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(df, df.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vectors.astype(float) - vectors[q].astype(float)) ** 2).sum(1))
        best = sorted((d, i) for i, d in enumerate(far) if i != q)[:10]
        own = sorted((x["rank"], x.vec_id, x.score) for x in found if x.query_id == q)
        assert [r for r, _, _ in own] == list(range(1, 11)) and all(s == pytest.approx(far[i]) for _, i, s in own)
        hits += len({i for _, i in best} & {i for _, i, _ in own})
    assert hits >= 0.9 * 300


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><nav><a href='/'>Home page of us</a></nav><div class='cookie-notice'>We use many cookies here</div>"
            "<article><h1>A &amp; B</h1><p>First <b>bold</b>\n words of it.</p><form>Your name</form><p>Second part, with more words.</p></article>"
            "<div id=comments><p>I like this very much indeed</p></div><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "just <i>plain</i> words"), (4, "u", "<p")], "page_id long, url string, html string")
    found = {x.page_id: x.text for x in main_text.with_main_text(pages).collect()}
    assert found == {1: "A & B\nFirst bold words of it.\nSecond part, with more words.", 2: "", 3: "just plain words", 4: "<p"}


@pytest.mark.parametrize("before, after", [
    ("<div class='site has-sidebar'>", "</div>"), ("<html class='cookies'><body>", "</body></html>"), ("<form action='/'>", "</form>"),
    ("<html class='cookies'><body><form><div class='with-sidebar'>", "</div></form></body></html>")])
@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_in_wrappers_named_as_boilerplate(before, after, element):
    text = "A page tells many things in its own words. " * 5
    page = (f"{before}<nav><a href='/'>Home page</a></nav><{element}><p>{text}</p></{element}><div id=comments><p>I like this</p>"
            f"<article class=comment>Me too</article></div><footer>Imprint</footer>{after}")
    assert main_text.main_text(page, {}) == text.strip()


def test_boilerplate_alone_is_no_main_text():
    teasers = "<aside class=related><article class=card>Read this as well</article></aside>"
    assert main_text.main_text("<nav><a href='/'>Home page of us</a></nav><footer>Imprint</footer>", {}) == ""
    assert main_text.main_text(f"<div><p>One page of many words in a row.</p></div>{teasers}", {}) == "One page of many words in a row."


@pytest.mark.parametrize("part, text", [
    ("<section id='related-work'><p>What others found before.</p></section>", "What others found before."),
    ("<p class='share-price'>It rose by five.</p>", "It rose by five."), ("<h2 class='menu-title'>Starters</h2>", "Starters"),
    ("<div class=menu><p>Soup of the day with bread</p></div>", "Soup of the day with bread"), ("<div class=menu><a href=/>Home</a> <a href=/b>Blog</a></div>", ""),
    ("<ul><li>One<li class=share>Share this<li>Two<li>Three</ul>", "One\nTwo\nThree"), ("<p class=ad>Buy now<p>And on it goes.", "And on it goes."),
    ("<p><b class=ad>Buy</b> no<br>line<br/>end</p>", "no line end"), ("<dl><dt class=promo>Now<dd>Less<dt>Term<dd>Sense</dl>", "Less\nTerm\nSense"),
    ("<table><tr><td class=ad>Buy<td>1<tr><td>2<table><tr><td>3</table><td>4</table>", "1\n2\n3\n4"),
    ("<div class='cookie-notice top'>We use cookies</div><div class='share-buttons'>Tell friends</div>", ""), ("<div id=comments><p>I like it</p></div>", "")])
@pytest.mark.parametrize("element", ["article", "div"])
def test_parts_of_a_text_and_what_is_none(part, text, element):
    before, after = "The first of many words in this text. " * 3, "The last of many words in this text. " * 3
    page = f"<nav><a href=/>Home</a></nav><{element}><p>{before}</p>{part}<p>{after}</{element}><footer>Imprint</footer>"
    assert main_text.main_text(page, {}) == "\n".join(x for x in (before.strip(), text, after.strip()) if x)


def test_cells_of_a_plain_table():
    text = "A page tells many things in its own words. " * 3
    page = f"<div><p>{text}</p><table class=form-table><tr><td>Height</td><td>4 m</td></tr></table><p>{text}</p></div>"
    assert main_text.main_text(page, {}) == f"{text.strip()}\nHeight\n4 m\n{text.strip()}"


def test_warc_round_trip(spark):
    pages = [(1, "http://a/ü", "x" * 700_000), (2, None, None), (3, "u\n", ""), (4, "u", "é"), (5, "u", "é"), (None, "u", "é"), (5, "u", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.write_archive(df, dt.datetime(2020, 1, 1))
    found = warc.read_archive(chunks).collect()
    assert chunks.where("record is not null").groupBy("record").count().agg({"count": "max"}).first()[0] == 5
    assert sorted((str(x.page_id), x.payload_bytes, x.record_type, x.refers_to) for x in found) == sorted([
        ("1", 700_000, "response", None), ("2", 0, "revisit", 3), ("3", 0, "response", None), ("4", 2, "revisit", 5),
        ("5", 2, "revisit", 5), ("5", 2, "response", None), ("None", 2, "revisit", 5)], key=lambda x: (x[0], x[1], x[2]))


def test_gradients():
    rng = np.random.default_rng(0)
    weights = {k: v.astype(float) for k, v in gru.new_weights(3, 2, rng).items()}
    inputs, mask, error = rng.normal(size=(4, 5, 3)), np.ones((4, 5)), rng.normal(size=4)
    mask[1, 3:] = 0
    grads = gru.gradients(weights, gru.logits(weights, inputs, mask)[1], error)
    for name, value in weights.items():
        step = np.zeros_like(value)
        step.flat[0] = 1e-3
        up, down = (gru.logits({**weights, name: value + s}, inputs, mask)[0] @ error for s in (step, -step))
        assert grads[name].flat[0] == pytest.approx((up - down) / 2e-3, rel=0.02, abs=1e-3)


def test_toxicity_on_held_out_rows():
    """The insults are made up for this test."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    def text(toxic, n=None):
        return " ".join("grumblo" + rng.choice("abcdef") if toxic and rng.random() < 0.08 else rng.choice(words) for _ in range(n or rng.randint(40, 200)))
    labels = np.array([i % 6 == 0 for i in range(900)], int)
    texts = [text(y) for y in labels]
    model = toxicity.Model(pa.array(texts[:600]), labels[:600])
    scores = np.array(list(model.scores(pa.array([*texts[600:], None, ""]))))
    assert ((scores[:300] >= toxicity.TOXIC) == labels[600:]).mean() > 0.95
    assert scores[-1] == scores[-2] == model.rate
    clean = [text(False, 20_000) for _ in range(3)]
    with_passage = [f"{x} {text(True, 300)} {x}" for x in clean]
    assert [x >= toxicity.TOXIC for x in model.scores(pa.array([*clean, *with_passage]))] == [False] * 3 + [True] * 3


@pytest.mark.parametrize("letters, space", [("的一是不了人我在有他这中大来上个国到说们", ""), ("abcdefghijklmnop", " ")])
def test_insults_anywhere_in_long_runs_of_letters(letters, space):
    """Texts without spaces, and words whose end is the insult. All are made up for this test."""
    rng = random.Random(6)
    insult = "坏蛋鬼" if not space else "grumblo"
    def text(toxic):
        words = ["".join(rng.choices(letters, k=16)) for _ in range(rng.randint(10, 40))]
        for k in rng.sample(range(len(words)), len(words) // 5 if toxic else 0):
            words[k] += insult
        return space.join(words)
    labels = np.array([i % 4 == 0 for i in range(900)], int)
    texts = pa.array([text(y) for y in labels])
    scores = np.array(list(toxicity.Model(texts[:600], labels[:600]).scores(texts[600:])))
    assert ((scores >= toxicity.TOXIC) == labels[600:]).mean() > 0.95


def test_no_document_is_toxic_without_usable_labels(spark, corpus):
    docs = frame(spark, corpus)
    for labels in ([], [(999, 1), (998, 0)]):
        assert toxicity.without_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).count() == len(corpus)


def test_empty_tables(spark):
    docs = frame(spark, [])
    assert near_duplicates.near_duplicates(docs, 85).count() == 0
    assert repeated_passages.without_repeats(docs).count() == 0
    assert contamination.without_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
    assert source_mix.mix_sources(docs).count() == 0
    assert token_archive.tokens(docs).count() == 0
    assert toxicity.without_toxic(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.with_main_text(pages).count() == 0
    assert warc.read_archive(warc.write_archive(pages, dt.datetime(2020, 1, 1))).count() == 0
