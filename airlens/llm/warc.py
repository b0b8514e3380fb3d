"""Web archives as a table of record chunks.

A row holds a WARC record or, of one with a large payload, a piece; the rows in order make a
valid archive. No step holds a second copy of a large payload: writers cut it into chunks,
and readers take one chunk after another and carry the digest along."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import ROW, numbered, table, union
from airlens.session import stored

#: Payload bytes in a row, and about how many go to Spark at once.
CHUNK, BATCH = 1 << 18, 1 << 22
#: Records with equal payloads of so many bytes or more refer to one of them.
REVISIT_BYTES = 0
_ID = "<urn:page:{}>"
_CHUNK = pa.schema([("record", pa.int64()), ("chunk", pa.int32()), ("last", pa.bool_()), ("data", pa.binary())])
_PAGE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                   ("record_type", pa.string()), ("refers_to", pa.int64())])


def _id(page_id: int | None) -> str:
    return _ID.format("" if page_id is None else page_id)


def _page_id(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _header(row: dict, date: str) -> bytes:
    response = row["refers"] is None
    fields = {
        "WARC-Type": "response" if response else "revisit", "WARC-Record-ID": _id(row["page_id"]), "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or "", safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["sha1"])).decode(),
        "WARC-X-Payload-Length": row["size"], "Content-Type": "text/html;charset=utf-8", "Content-Length": row["size"] if response else 0}
    if not response:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _id(row["refers"]["page_id"])}
    return "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items()), "", ""]).encode()


def write_archive(pages: DataFrame, date: dt.datetime, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``(record, chunk, last, data)``: a record for each row of ``pages (page_id, url, html)``,
    stored in the shared folder. One with a payload of up to ``CHUNK`` bytes is a single row.

    Of equal payloads, that of the largest page_id is written, of repeated ids the last row's;
    the other records refer to it. A null page counts as empty."""
    pages = numbered(pages.select("page_id", "url", "html"))
    facts = stored(pages.select(ROW, "page_id", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"),
                                F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("size")), "payloads")
    copies = (facts.where(F.col("size") >= revisit_bytes).groupBy("sha1").agg(F.max(F.struct("page_id", ROW)).alias("refers"), F.count("*").alias("copies"))
              .where("copies > 1").drop("copies"))
    refers = F.when(F.col(f"refers.{ROW}") != F.col(ROW), F.when(F.col("size") >= revisit_bytes, F.col("refers")))
    facts = facts.join(copies, "sha1", "left").withColumn("refers", refers).drop("page_id")
    stamp = date.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, held = [], 0
        for batch in batches:
            payloads = batch.column("html")
            for at, row in enumerate(batch.drop_columns(["html"]).to_pylist()):
                payload = payloads[at].as_buffer() if row["refers"] is None and payloads[at].is_valid else None
                payload = memoryview(payload or b"")
                parts = [_header(row, stamp), *(payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)), b"\r\n\r\n"]
                if len(payload) <= CHUNK:
                    parts = [b"".join(parts)]
                for chunk, data in enumerate(parts):
                    ready.append({"record": row[ROW], "chunk": chunk, "last": chunk == len(parts) - 1, "data": bytes(data)})
                    held += len(data)
                    if held >= BATCH:
                        yield pa.RecordBatch.from_pylist(ready, _CHUNK)
                        ready, held = [], 0
        yield pa.RecordBatch.from_pylist(ready, _CHUNK)

    return stored(pages.join(facts, ROW).mapInArrow(write, "record long, chunk int, last boolean, data binary"), "warc")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields, digest, left, out = {}, hashlib.sha1(), 0, []
    for batch in batches:
        for chunk, last, data in zip(batch.column("chunk").to_pylist(), batch.column("last").to_pylist(), batch.column("data"), strict=True):
            data = memoryview(data.as_buffer())
            if chunk == 0:
                header, _, rest = bytes(data).partition(b"\r\n\r\n")
                fields = dict(x.split(": ", 1) for x in header.decode().split("\r\n")[1:])
                digest, left, data = hashlib.sha1(), int(fields["Content-Length"]), memoryview(rest)
            digest.update(data[:left])
            left -= min(left, len(data))
            if not last:
                continue
            found, response = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
            if response and base64.b32encode(digest.digest()).decode() != found:
                raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
            out.append({"page_id": _page_id(fields["WARC-Record-ID"]), "payload_bytes": int(fields["WARC-X-Payload-Length"]),
                        "payload_digest": found, "record_type": fields["WARC-Type"],
                        "refers_to": None if response else _page_id(fields["WARC-Refers-To"])})
        yield pa.RecordBatch.from_pylist(out, _PAGE)
        out = []


def read_archive(chunks: DataFrame) -> DataFrame:
    """The records of an archive: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. Every payload is read again and held against its digest. Only records of
    several rows are shuffled, to bring their pieces together."""
    single = F.col("last") & (F.col("chunk") == 0)
    pieces = chunks.where(~single).repartition("record").sortWithinPartitions("record", "chunk")
    return union([x.mapInArrow(_read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
                  for x in (chunks.where(single), pieces)])


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to a web archive and lists the records read back from it."""
    return read_archive(write_archive(table(spark, data_dir, "pages"), dt.datetime.now(dt.timezone.utc)))
