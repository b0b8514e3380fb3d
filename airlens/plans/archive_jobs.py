"""Jobs over the archived daily summaries (table ``aq_archive``).

Each job takes a session and the folder holding the landed tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.operators import alerts, curation, messages, smog, summaries, trends
from airlens.operators.reports import city_history
from airlens.session import fresh_dir
from airlens.sinks.tables import write_table
from airlens.sources.tables import ARCHIVE, CITIES, SCHEMAS, read_table

ALERT_COLUMNS = summaries.POSITION + summaries.SUMMARY_FIELDS

# The city the city-page jobs show when none is chosen.
DEFAULT_CITY = "Velmora"


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVE)


def unhealthy_pm25_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 days whose median is a number strictly between 60 and 120."""
    return summaries.in_band(_archive(spark, data_dir)).select(*ALERT_COLUMNS)


def unhealthy_pm25_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original alert's result: the band compared on the median's integer part."""
    return summaries.in_band(_archive(spark, data_dir), truncate=True).select(*ALERT_COLUMNS)


def pm25_severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 days labelled unhealthy or hazardous."""
    return summaries.severity_bands(_archive(spark, data_dir))


def alert_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy PM2.5 days as unframed Avro bodies of the alert record."""
    days = summaries.in_band(_archive(spark, data_dir))
    return alerts.as_avro(days, read_table(spark, data_dir, SCHEMAS), keep=summaries.POSITION)


def summary_avro_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive row as a framed Avro value of the latest history record version."""
    return messages.summaries_as_messages(_archive(spark, data_dir), read_table(spark, data_dir, SCHEMAS))


def city_month_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and month: PM2.5 days, unhealthy days and hazardous days."""
    return summaries.month_alert_counts(_archive(spark, data_dir))


def unhealthy_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days above the unhealthy PM2.5 threshold, per city."""
    return summaries.unhealthy_episodes(_archive(spark, data_dir))


def summary_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows with the five statistics as 32-bit floats."""
    return summaries.typed(_archive(spark, data_dir))


def daily_species_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per city and day with the mean median of each specie."""
    return summaries.species_pivot(_archive(spark, data_dir))


def worst_pm25_cities_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the ten cities with the highest mean PM2.5 median, ties kept."""
    return summaries.worst_cities_monthly(_archive(spark, data_dir))


def city_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, approximate 10th, 50th and 90th percentiles of PM2.5 medians."""
    return summaries.pm25_quantiles(_archive(spark, data_dir))


def daily_reporting_cities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the number of distinct cities that reported anything."""
    return summaries.daily_reporting_cities(_archive(spark, data_dir))


def summary_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specie and statistic: empty, NaN, numeric and other values."""
    return summaries.value_audit(_archive(spark, data_dir))


def summary_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows whose statistics contradict each other, one row per broken rule."""
    return summaries.consistency_violations(_archive(spark, data_dir))


def specie_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specie labels that differ from another only by case or surrounding spaces."""
    return summaries.specie_label_variants(_archive(spark, data_dir))


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names that differ from another only by Unicode composition or spaces."""
    return summaries.city_name_variants(_archive(spark, data_dir))


def archive_repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-summary records archived at more than one message position."""
    return summaries.repeated_records(_archive(spark, data_dir))


def grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, country, city, specie) cells holding several rows."""
    return summaries.grain_conflicts(_archive(spark, data_dir))


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive (country, city) pairs missing from the city list."""
    return summaries.unknown_cities(_archive(spark, data_dir), read_table(spark, data_dir, CITIES))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows of the cities on the live watch list."""
    return summaries.on_watchlist(_archive(spark, data_dir), read_table(spark, data_dir, CITIES))


def city_specie_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city and specie: first and last day, days reported and days missing."""
    return summaries.coverage(_archive(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing days inside each city's and specie's reported range."""
    return summaries.coverage_gaps(_archive(spark, data_dir))


def country_daily_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 medians per country and day."""
    return summaries.country_daily(_archive(spark, data_dir))


def city_monthly_pm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 medians per city and month."""
    return summaries.city_monthly(_archive(spark, data_dir))


def city_pm25_history(spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """One city's archived PM2.5 history, as the city page lists it."""
    return city_history(_archive(spark, data_dir), city)


def smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unhealthy PM2.5 days of neighbouring cities joined into events."""
    return smog.smog_events(_archive(spark, data_dir), read_table(spark, data_dir, CITIES))


def pm25_year_on_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PM2.5 per city beside the same calendar days a year earlier."""
    return trends.year_on_year(_archive(spark, data_dir))


def archive_curate(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                   quarantine_dir: str | None = None) -> DataFrame:
    """The analysis-ready daily table: one typed row per day, country, city and specie.

    Written to ``table_dir``; unusable archive rows go to ``quarantine_dir`` with their reason.
    """
    archive = _archive(spark, data_dir)
    write_table(curation.quarantined(archive), quarantine_dir or fresh_dir(spark, "archive-quarantine"))
    table = curation.curated(archive)
    path = table_dir or fresh_dir(spark, "archive-curated")
    write_table(table, path)
    return spark.read.schema(table.schema).parquet(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the landed tables (registered as views under their names)
# that state what the jobs above return; tests compare each job with its statement.

# A median (or other statistic) text read as a number: trimmed, then a decimal
# with optional sign, fraction and exponent; anything else is null.
_NUM = ("CASE WHEN regexp_full_match(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), "
        "'[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
        "THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
_M = _NUM.format(x="median")
_POS = '"topic", "partition", "offset"'
_ALERT_COLS = _POS + ', "date", country, city, specie, "count", "min", "max", median, variance'

UNHEALTHY_PM25_DAYS_SQL = f"""
SELECT {_ALERT_COLS} FROM aq_archive
WHERE specie = 'pm25' AND {_M} > 60 AND {_M} < 120
"""

UNHEALTHY_PM25_TRUNCATED_SQL = f"""
SELECT {_ALERT_COLS} FROM aq_archive
WHERE specie = 'pm25'
  AND regexp_full_match(median, '\\s*[+-]?\\d+(\\.\\d+)?\\s*')
  AND TRY_CAST(regexp_extract(median, '^\\s*([+-]?\\d+)', 1) AS BIGINT) > 60
  AND TRY_CAST(regexp_extract(median, '^\\s*([+-]?\\d+)', 1) AS BIGINT) < 120
"""

PM25_SEVERITY_BANDS_SQL = f"""
SELECT {_POS}, "date", country, city, median, m AS median_value,
       CASE WHEN m > 60 AND m < 120 THEN 'unhealthy' ELSE 'hazardous' END AS band
FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie = 'pm25')
WHERE (m > 60 AND m < 120) OR m > 120
"""

CITY_MONTHLY_PM25_SQL = f"""
SELECT country, city, substr("date", 1, 7) AS month, count(*) AS "rows",
       count(DISTINCT "date") AS days, avg(m) AS mean_median, min(m) AS min_median,
       max(m) AS max_median
FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie = 'pm25') WHERE m IS NOT NULL
GROUP BY ALL
"""

COUNTRY_DAILY_PM25_SQL = f"""
SELECT country, "date", count(*) AS "rows", count(DISTINCT city) AS cities,
       avg(m) AS mean_median, max(m) AS max_median
FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie = 'pm25') WHERE m IS NOT NULL
GROUP BY ALL
"""

CITY_MONTH_ALERT_COUNTS_SQL = f"""
SELECT country, city, substr("date", 1, 7) AS month, count(DISTINCT "date") AS pm25_days,
       count(DISTINCT CASE WHEN m > 60 AND m < 120 THEN "date" END) AS unhealthy_days,
       count(DISTINCT CASE WHEN m > 120 THEN "date" END) AS hazardous_days
FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie = 'pm25') WHERE m IS NOT NULL
GROUP BY ALL
"""

WORST_PM25_CITIES_MONTHLY_SQL = f"""
SELECT month, CAST("rank" AS INTEGER) AS "rank", country, city, mean_median, days FROM (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY mean_median DESC) AS "rank" FROM (
    SELECT country, city, substr("date", 1, 7) AS month, avg(m) AS mean_median,
           count(DISTINCT "date") AS days
    FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie = 'pm25') WHERE m IS NOT NULL
    GROUP BY ALL))
WHERE "rank" <= 10
"""

DAILY_REPORTING_CITIES_SQL = """
SELECT "date", count(DISTINCT (country, city)) AS cities FROM aq_archive GROUP BY "date"
"""

SUMMARY_VALUE_AUDIT_SQL = f"""
WITH v AS (
  SELECT specie, "column", v, regexp_replace(v, '^\\s+|\\s+$', '', 'g') AS t
  FROM (UNPIVOT (SELECT specie, "count", "min", "max", median, variance FROM aq_archive)
        ON "count", "min", "max", median, variance INTO NAME "column" VALUE v))
SELECT specie, "column", count(*) AS "rows",
       count(*) FILTER (WHERE t = '') AS empty,
       count(*) FILTER (WHERE lower(t) = 'nan') AS nan,
       count(*) FILTER (WHERE {_NUM.format(x="v")} IS NOT NULL) AS numeric,
       count(*) FILTER (WHERE t <> '' AND lower(t) <> 'nan' AND {_NUM.format(x="v")} IS NULL) AS other
FROM v GROUP BY ALL
"""

SUMMARY_CONSISTENCY_VIOLATIONS_SQL = f"""
WITH n AS (
  SELECT *, {_NUM.format(x='"min"')} AS a, {_M} AS b, {_NUM.format(x='"max"')} AS c,
         {_NUM.format(x='"count"')} AS k, {_NUM.format(x="variance")} AS s FROM aq_archive)
SELECT {_POS}, 'order' AS rule, "min", median, "max", "count", variance FROM n
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND NOT (a <= b AND b <= c)
UNION ALL
SELECT {_POS}, 'count', "min", median, "max", "count", variance FROM n
WHERE k IS NOT NULL AND (k <> floor(k) OR k < 1)
UNION ALL
SELECT {_POS}, 'variance', "min", median, "max", "count", variance FROM n WHERE s < 0
"""

ARCHIVE_REPEATED_RECORDS_SQL = """
SELECT "date", country, city, specie, "count", "min", "max", median, variance, count(*) AS positions
FROM aq_archive GROUP BY ALL HAVING count(*) >= 2
"""

GRAIN_CONFLICTS_SQL = """
SELECT "date", country, city, specie, count(*) AS "rows",
       count(DISTINCT ("count", "min", "max", median, variance)) AS records,
       count(DISTINCT median) AS medians
FROM aq_archive GROUP BY ALL HAVING count(*) >= 2
"""

UNKNOWN_CITIES_SQL = """
SELECT country, city, count(*) AS "rows" FROM aq_archive a
WHERE NOT EXISTS (SELECT 1 FROM aq_cities c WHERE c.country = a.country AND c.city = a.city)
GROUP BY ALL
"""

WATCHLIST_FILTER_SQL = """
SELECT * FROM aq_archive WHERE city IN (SELECT city FROM aq_cities WHERE polled)
"""

CITY_SPECIE_COVERAGE_SQL = """
SELECT country, city, specie, min(d) AS first_date, max(d) AS last_date,
       count(DISTINCT d) AS days, count(*) AS "rows",
       CAST(date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d) AS BIGINT) AS missing_days
FROM (SELECT *, TRY_CAST("date" AS DATE) AS d FROM aq_archive
      WHERE regexp_full_match("date", '\\d{4}-\\d{2}-\\d{2}'))
WHERE d IS NOT NULL GROUP BY ALL
"""

SPECIE_LABEL_VARIANTS_SQL = """
WITH l AS (SELECT specie, lower(regexp_replace(specie, '^\\s+|\\s+$', '', 'g')) AS canonical,
                  count(*) AS "rows" FROM aq_archive GROUP BY specie)
SELECT specie, canonical, "rows" FROM l
WHERE canonical IN (SELECT canonical FROM l GROUP BY canonical HAVING count(*) > 1)
"""

CITY_PM25_HISTORY_SQL = f"""
SELECT {_POS}, "date", country, city, specie, median FROM aq_archive
WHERE specie = 'pm25' AND city = 'Velmora'
"""

UNHEALTHY_EPISODES_SQL = f"""
WITH bad AS (
  SELECT DISTINCT country, city, TRY_CAST("date" AS DATE) AS d FROM aq_archive
  WHERE specie = 'pm25' AND {_M} > 60 AND regexp_full_match("date", '\\d{{4}}-\\d{{2}}-\\d{{2}}')),
g AS (SELECT *, d - CAST(row_number() OVER (PARTITION BY country, city ORDER BY d) AS INTEGER) AS grp
      FROM bad WHERE d IS NOT NULL)
SELECT country, city, min(d) AS start_date, max(d) AS end_date,
       CAST(date_diff('day', min(d), max(d)) + 1 AS INTEGER) AS days
FROM g GROUP BY country, city, grp
"""

DAILY_SPECIES_PIVOT_SQL = f"""
SELECT "date", country, city,
{", ".join(f"avg(CASE WHEN specie = '{s}' THEN m END) AS {s.replace('-', '_')}" for s in summaries.SPECIES)}
FROM (SELECT *, {_M} AS m FROM aq_archive WHERE specie IN ({", ".join(f"'{s}'" for s in summaries.SPECIES)}))
GROUP BY ALL
"""

CITY_NAME_VARIANTS_SQL = """
WITH l AS (SELECT country, city,
                  regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g') AS canonical,
                  count(*) AS "rows" FROM aq_archive GROUP BY country, city)
SELECT country, city, canonical, "rows" FROM l
WHERE (country, canonical) IN (SELECT (country, canonical) FROM l GROUP BY country, canonical
                               HAVING count(*) > 1)
"""


def float32_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?') "
            f"THEN TRY_CAST({t} AS FLOAT) "
            f"WHEN lower({t}) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS FLOAT) "
            f"WHEN lower({t}) IN ('infinity', '+infinity') THEN CAST('Infinity' AS FLOAT) "
            f"WHEN lower({t}) = '-infinity' THEN CAST('-Infinity' AS FLOAT) END")


SUMMARY_TYPED_SQL = f"""
SELECT {_POS}, {", ".join(f'{float32_sql(chr(34) + c + chr(34))} AS "{c}"' for c in summaries.STATISTICS)},
       specie, country, city
FROM aq_archive
"""


def _avro_string_sql(x: str) -> str:
    """Hex of the Avro encoding of a string: zig-zag varint byte length, then UTF-8 bytes."""
    z = f"(strlen({x}) * 2)"
    varint = (f"CASE WHEN {z} < 128 THEN printf('%02X', {z}) "
              f"WHEN {z} < 16384 THEN printf('%02X%02X', ({z} & 127) | 128, {z} >> 7) "
              f"WHEN {z} < 2097152 THEN printf('%02X%02X%02X', ({z} & 127) | 128, "
              f"(({z} >> 7) & 127) | 128, {z} >> 14) "
              f"ELSE printf('%02X%02X%02X%02X', ({z} & 127) | 128, (({z} >> 7) & 127) | 128, "
              f"(({z} >> 14) & 127) | 128, {z} >> 21) END")
    return f"({varint} || hex(encode({x})))"


_SUMMARY_BODY = " || ".join(_avro_string_sql(f'"{c}"') for c in summaries.SUMMARY_FIELDS)

ALERT_AVRO_ENCODE_SQL = f"""
SELECT {_POS}, unhex({_SUMMARY_BODY}) AS value FROM aq_archive
WHERE specie = 'pm25' AND {_M} > 60 AND {_M} < 120
"""

SUMMARY_AVRO_ENCODE_SQL = f"""
SELECT {_POS}, unhex('0000000007' || {_SUMMARY_BODY}
       || CASE WHEN station IS NULL THEN '00' ELSE '02' || {_avro_string_sql("station")} END) AS value
FROM aq_archive
"""

COVERAGE_GAPS_SQL = """
WITH d AS (SELECT DISTINCT country, city, specie, TRY_CAST("date" AS DATE) AS day FROM aq_archive
           WHERE regexp_full_match("date", '\\d{4}-\\d{2}-\\d{2}')),
p AS (SELECT *, lag(day) OVER (PARTITION BY country, city, specie ORDER BY day) AS prev
      FROM d WHERE day IS NOT NULL)
SELECT country, city, specie, CAST(prev + 1 AS DATE) AS gap_start, CAST(day - 1 AS DATE) AS gap_end,
       CAST(date_diff('day', prev, day) - 1 AS INTEGER) AS missing_days
FROM p WHERE date_diff('day', prev, day) > 1
"""

_DAY = """CASE WHEN regexp_full_match("date", '\\d{4}-\\d{2}-\\d{2}') THEN TRY_CAST("date" AS DATE) END"""

PM25_YEAR_ON_YEAR_SQL = f"""
WITH d AS (
  SELECT country, city, {_DAY} AS day, avg({_M}) AS y FROM aq_archive
  WHERE specie = 'pm25' AND {_M} IS NOT NULL AND {_DAY} IS NOT NULL GROUP BY ALL)
SELECT a.country, a.city, strftime(a.day, '%Y-%m') AS month, count(*) AS days, avg(a.y) AS mean_pm25,
       avg(b.y) AS previous_pm25
FROM d a JOIN d b ON a.country = b.country AND a.city = b.city AND year(a.day) = year(b.day) + 1
     AND month(a.day) = month(b.day) AND dayofmonth(a.day) = dayofmonth(b.day)
WHERE NOT (month(a.day) = 2 AND dayofmonth(a.day) = 29)
GROUP BY ALL
"""

ARCHIVE_CURATE_SQL = f"""
WITH n AS (
  SELECT {_DAY} AS day, country, regexp_replace(nfc_normalize(city), '^\\s+|\\s+$', '', 'g') AS name,
         lower(regexp_replace(specie, '^\\s+|\\s+$', '', 'g')) AS kind, {_POS},
         {_NUM.format(x='"count"')} AS k, {_NUM.format(x='"min"')} AS a, {_NUM.format(x='"max"')} AS c, {_M} AS b,
         {_NUM.format(x="variance")} AS s FROM aq_archive)
SELECT day AS "date", country, name AS city, kind AS specie, k AS "count", a AS "min", c AS "max", b AS median,
       s AS variance, sources
FROM (SELECT *, count(*) OVER (PARTITION BY day, country, name, kind) AS sources,
             row_number() OVER (PARTITION BY day, country, name, kind
                                ORDER BY k DESC, "offset" DESC, "partition", "topic") AS place
      FROM n WHERE day IS NOT NULL AND k >= 1 AND k = floor(k) AND a <= b AND b <= c AND s >= 0)
WHERE place = 1
"""
