"""Feed bodies and CSV lines are read exactly as written. All input is made up."""

import pytest

from airlens.operators import history_csv, messages

HEADER = "Date,Country,City,Specie,count,min,max,median,variance"


def _body(pm25: str) -> str:
    return '{"status":"ok","data":{"time":{"v":1625097600},"iaqi":{"pm25":{"v":%s},"h":{"v":1},"t":{"v":2},"w":{"v":3}}}}' % pm25


def test_csv_cells(spark):
    city = ['5" pipe', '"a, ""b"""', '"x y"', "plain"]
    lines = [HEADER] + [f"2020-01-01,AA,{c},pm25,1,2,3,4,5" for c in city] + ["2020-01-01,AA,B,pm25,1,2,3,4,5\r\r", ",".join(['"q"'] * 20_000)]
    rows = [("f", i + 1, x) for i, x in enumerate(lines)]
    found = history_csv.parse(spark.createDataFrame(rows, "file_name string, line_no int, line string")).orderBy("line_no").collect()
    assert [x.city for x in found[:4]] == ['5" pipe', 'a, "b"', "x y", "plain"]
    assert found[4].variance == "5\r" and found[5].reason == "cell_count"


def test_reading_times(spark):
    texts = spark.createDataFrame([("0000001625097600",), ("1625097600\n",), ("9" * 40,)], "t string")
    found = [x[0] for x in texts.select(messages.reading_time(texts.t).cast("long")).collect()]
    assert found == [1625097600, None, None]
