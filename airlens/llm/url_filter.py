"""Filters pages by a list of hosts and paths.

A page's URL may be listed under many keys: its host or any parent domain, with any start of
its path. A blocked Bloom filter of the listed keys passes the few that may be listed; an
exact join of these then decides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.llm.tables import ROW, table, with_row_numbers
from airlens.session import stored

#: Rules of the standard list: verdict, host, path.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
#: A key sets ``BITS`` bits of one block of 64. The filter has a block for every ``BLOCK_KEYS``
#: listed keys, so one in a hundred unlisted keys passes; beyond ``MOST_BLOCKS``, or 4 MB, more do.
BITS, BLOCK_KEYS, MOST_BLOCKS = 4, 6, 1 << 19
_KEYS = "__keys"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(key, F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key within its block. Java shifts by the last six bits of a number."""
    bits = F.lit(0).cast("long")
    for k in range(BITS):
        place = F.shiftrightunsigned(key, 20 + 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(rules: DataFrame) -> bytes:
    """The filter of all rules: blocks of eight bytes, one after another."""
    key, n = F.xxhash64("host", "path"), min(MOST_BLOCKS, 1 + rules.count() // BLOCK_KEYS)
    blocks = bytearray(8 * n)
    for block, bits in rules.select(_block(key, n).alias("block"), _bits(key).alias("bits")).groupBy("block").agg(F.bit_or("bits")).collect():
        blocks[8 * block : 8 * block + 8] = bits.to_bytes(8, "big", signed=True)
    return bytes(blocks)


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict.

    ``rules (verdict, host, path)`` fit a host and all its subdomains if the page's path
    starts with theirs. The longest wins, with its host and path taken together; of equal
    ones, the longer host. Pages that no rule fits get the default and a null rule. So do
    null URLs and those without ://, whose host and path are empty."""
    rules = rules.select("verdict", "host", "path").dropDuplicates(["host", "path"])
    filled = bloom_filter(rules)
    # No URL is long enough for this to grow with the list.
    lengths = rules.agg(F.sort_array(F.collect_set(F.length("path")))).first()[0]
    pages = with_row_numbers(pages.drop("host", "path", "rule", "verdict")).withColumns({"host": url_host("url"), "path": url_path("url")})
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
                         lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda host: F.transform(starts, lambda path: F.struct(host.alias("host"), path.alias("path")))))

    def listed(x: Column) -> Column:
        key = F.xxhash64(x["host"], x["path"])
        block = F.conv(F.hex(F.substring(F.lit(filled), 8 * _block(key, len(filled) // 8) + 1, F.lit(8))), 16, -10).cast("long")
        return block.bitwiseAND(_bits(key)) == _bits(key)

    pages = stored(pages.withColumn(_KEYS, F.filter(keys, listed)), "pages")
    possible = pages.where(F.size(_KEYS) > 0)
    found = possible.select(ROW, F.explode(_KEYS).alias("key")).select(ROW, "key.*").join(rules, ["host", "path"])
    size = (F.length("host") + F.length("path")).alias("size")
    best = found.groupBy(ROW).agg(F.max(F.struct(size, F.length("host").alias("host_size"), F.concat("host", "path").alias("rule"), "verdict")).alias("best"))
    ruled = possible.join(best, ROW, "left").withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
    others = pages.where(F.size(_KEYS) == 0).withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    return ruled.drop(ROW, _KEYS, "best").unionByName(others.drop(ROW, _KEYS))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with the verdict of the standard list on its URL."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judged(table(spark, data_dir, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
