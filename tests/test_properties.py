import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airlens.functions.avro import Layout, decode_frame, encode_record, frame
from airlens.functions.numbers import numeric_value, truncated_int

LAYOUT = Layout((("a", "string"), ("b", "string"), ("c", "optional_string")))
TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=300)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, st.one_of(st.none(), TEXT)), min_size=1, max_size=20))
def test_decoding_inverts_encoding(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    for (a, b, c), r in zip(rows, df.select(frame(9, encode_record(LAYOUT)).alias("v")).collect()):
        assert decode_frame(bytes(r["v"]), {9: LAYOUT}) == (9, None, {"a": a, "b": b, "c": c})


def _number(text):
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    return float(t) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t) else None


def _integer_part(text):
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?\d+)(\.\d+)?[ \t\n\x0b\f\r]*", text)
    return int(m.group(1)) if m else None


NUMBERISH = st.text(st.sampled_from(list("0123456789+-.eE \tNa")), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(NUMBERISH, min_size=1, max_size=200))
def test_number_reading_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(numeric_value("v").alias("n"), truncated_int("v").alias("i")).collect()
    for t, r in zip(texts, got):
        assert r["n"] == _number(t), t
        assert r["i"] == _integer_part(t), t


CELL = st.text(st.sampled_from(list('ab ,"xY1.-')), min_size=1, max_size=6)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(CELL, min_size=9, max_size=9), min_size=1, max_size=30))
def test_csv_lines_bind_back_to_their_cells(spark, rows):
    import csv
    import io

    from airlens.operators import history_csv

    def line(cells):
        out = io.StringIO()
        csv.writer(out, lineterminator="").writerow(cells)
        return out.getvalue()

    header = "Date,Country,City,Specie,count,min,max,median,variance"
    lines = [("f.csv", 1, header)] + [("f.csv", i + 2, line(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    got = {r["line_no"]: [r[f] for f in history_csv.FIELDS] for r in history_csv.normalize(df).collect()}
    assert got == {i + 2: r for i, r in enumerate(rows)}
