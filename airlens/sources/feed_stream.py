"""A streaming source that polls the air-quality feed for a list of cities.

Each micro-batch is one polling round: every city's current document is fetched once,
the cities spread over several tasks, and the raw response lands as
``(city, round, fetched_at, http_status, payload)``. Parsing stays a separate step
(``airlens.operators.feed.parse``) over the landed responses, because the feed only
serves current values: a round cannot be replayed, but landed responses can.

Register it once per session and read it like any stream::

    spark.dataSource.register(FeedSource)
    polls = (spark.readStream.format("airq_feed")
             .option("url", "https://feed.example/{city}/?token=...")
             .option("cities", json.dumps(["Velmora", "Quito"]))
             .option("interval_seconds", "30").load())

``url`` is a template in which ``{city}`` is replaced by the URL-quoted city name.
"""

from __future__ import annotations

import json
import time
from urllib.parse import quote

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = "city string, round bigint, fetched_at timestamp, http_status int, payload string"


class _Round(InputPartition):
    def __init__(self, round_no: int, cities: list[str]):
        self.round_no = round_no
        self.cities = cities


def fetch(url_template: str, city: str, timeout: float) -> tuple[int, str]:
    """One request for one city: (HTTP status, body text); transport errors give status 0."""
    import urllib.error
    import urllib.request

    url = url_template.replace("{city}", quote(city, safe=""))
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return getattr(response, "status", 200) or 200, response.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")
    except (urllib.error.URLError, OSError) as e:
        return 0, str(e)


class FeedStreamReader(DataSourceStreamReader):
    """Offsets are polling rounds of ``interval_seconds``; each new batch polls once."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.cities = json.loads(options["cities"])
        self.interval = float(options.get("interval_seconds", "30"))
        self.tasks = max(1, int(options.get("partitions", "4")))
        self.timeout = float(options.get("timeout_seconds", "10"))

    def _now(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"round": self._now() - 1}

    def latestOffset(self) -> dict:
        return {"round": self._now()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        if end["round"] <= start["round"]:
            return []
        chunks = [self.cities[i::self.tasks] for i in range(self.tasks)]
        return [_Round(end["round"], chunk) for chunk in chunks if chunk]

    def read(self, partition: _Round):
        import datetime as dt

        for city in partition.cities:
            status, payload = fetch(self.url, city, self.timeout)
            yield (city, partition.round_no, dt.datetime.now(dt.timezone.utc), status, payload)

    def commit(self, end: dict) -> None:
        pass


class FeedSource(DataSource):
    """``format("airq_feed")``: one poll of every listed city per round."""

    @classmethod
    def name(cls) -> str:
        return "airq_feed"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        return FeedStreamReader(self.options)
