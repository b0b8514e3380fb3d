"""Messages with an unknown schema id, read with the schema that fits."""

from airlens.functions.avro import decode_frame, layout_from_schema
from airlens.operators.messages import HISTORY_FIELDS, POSITION
from airlens.plans import message_jobs, stream_jobs
from airlens.sources.tables import ARCHIVE, SCHEMAS, read_table
from airlens.streaming import jobs


def test_recovered_records(spark, data_dir, tmp_path):
    versions = sorted(((x.version, layout_from_schema(x.schema)) for x in read_table(spark, data_dir, SCHEMAS).collect()
                       if x.subject == "airq.history-value"), key=lambda x: -x[0])
    expected = {}
    for x in message_jobs.message_rejects(spark, data_dir).where("topic = 'airq.history' and reason = 'unknown_schema'").collect():
        for version, layout in versions:
            sid, reason, fields = decode_frame(bytes(x.value), dict.fromkeys([int.from_bytes(x.value[1:5], "big")], layout))
            if reason is None:
                expected[x.partition, x.offset] = (version, *(fields.get(f) for f in HISTORY_FIELDS))
                break
    path = str(tmp_path / "archive")
    found = {(x.partition, x.offset): tuple(x)[3:] for x in stream_jobs.message_recover(spark, data_dir, path).collect()}
    assert found == expected and expected
    archive = {(x.partition, x.offset): tuple(x[f] for f in HISTORY_FIELDS) for x in jobs.read_archive(spark, path).collect()}
    assert all(archive[p] == x[1:] for p, x in expected.items())
    before = {(x.partition, x.offset) for x in read_table(spark, data_dir, ARCHIVE).select(*POSITION).collect()}
    assert set(archive) == before | set(expected)
    decoded = {(x.partition, x.offset) for x in message_jobs.message_decode(spark, data_dir).select(*POSITION).collect()}
    assert not decoded & set(expected)
