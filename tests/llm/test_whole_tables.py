"""The jobs over whole tables give, in every column, what a plain reading of each text gives."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from airlens.llm import contamination, repeated_passages, token_archive, warc

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(1, 9))) for _ in range(300)] + ["Été", "naïve", "東京"]


def text(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


PASSAGE, LONG, ITEM, SHORT = text(130), text(400), text(20), text(4)
DOCUMENTS = [
    (1, text(50) + PASSAGE + text(30)), (2, PASSAGE), (3, None), (4, ""), (5, LONG), (6, LONG), (7, text(300) + " " + ITEM.upper() + ", " + text(10)),
    (8, "x" * 900), (9, text(9) + " " + SHORT + " " + text(5)), (10, PASSAGE[:399]), (11, ITEM + " " + text(3) + " " + ITEM), (12, text(3000)), (13, PASSAGE[40:460] + "é"),
]
BENCHMARK = [("b10", ITEM), ("b9", ITEM + " " + text(5)), ("short", SHORT), ("none", None), ("empty", " - "), ("far", text(40))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    pages = [(i, f"http://example.com/{i}", x) for i, x in DOCUMENTS]
    spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3).write.parquet(f"{path}/pages.parquet")
    return path


def rows(df, *columns):
    return sorted(tuple(x) for x in df.select(*columns).collect())


def test_repeated_passages(spark, folder):
    texts = {i: (x or "").encode() for i, x in DOCUMENTS}
    seen = {}
    for i, data in texts.items():
        for at in range(len(data) - 399):
            seen.setdefault(data[at : at + 400], []).append((i, at))
    removed = {i: bytearray(len(data)) for i, data in texts.items()}
    for places in seen.values():
        for i, at in places if len(places) > 1 else []:
            removed[i][at : at + 400] = b"\1" * 400
    expected = [(i, len(data), sum(removed[i]), len(re.findall(b"\1+", bytes(removed[i]))),
                 hashlib.sha256(bytes(x for x, gone in zip(data, removed[i]) if not gone)).hexdigest()) for i, data in texts.items()]
    assert sum(x[2] > 0 for x in expected) >= 6
    assert rows(repeated_passages.document_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_contamination(spark, folder):
    def words(x):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), x or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    expected = []
    for i, x in DOCUMENTS:
        own, hit, items = words(x), set(), set()
        for item, y in BENCHMARK:
            asked = words(y)
            n = min(13, len(asked))
            windows = {tuple(asked[k : k + n]) for k in range(len(asked) - n + 1)} if n else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at : at + n]) in windows:
                    hit.update(range(at, at + n))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.append((i, len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own)))
    assert {x[5] for x in expected if x[2]} == {True}
    assert rows(contamination.document_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_token_archive(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected, start = [], 0
    for i, x in DOCUMENTS:
        ids = [*tokenizer.encode(x or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))))
        start += len(ids)
    assert rows(token_archive.document_tokens(spark, folder), "doc_id", "start", "n_tokens", "ids_crc32") == expected


def test_web_archive(spark, folder):
    payloads = {i: (x or "").encode() for i, x in DOCUMENTS}
    last = {data: i for i, data in payloads.items()}
    expected = [(i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *(("response", None) if last[data] == i else ("revisit", last[data])))
                for i, data in payloads.items()]
    assert rows(warc.page_records(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected
