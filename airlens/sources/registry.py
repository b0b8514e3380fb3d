"""The schema registry: versioned Avro record schemas per subject.

A subject is ``<topic>-value``. The registry is a small table of
``(subject, version, schema_id, schema)``; one id may serve several versions.
Consumers resolve it once when a job starts, as a registry client does, so the
few registry rows are read on the driver. Everything that touches messages runs
on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.functions.avro import Layout, layout_from_schema


def subject_of(topic: str) -> str:
    """The value subject under which a topic's schemas are registered."""
    return f"{topic}-value"


def latest_per_subject(schemas: DataFrame) -> DataFrame:
    """One row per subject: the registry row of its highest version, unchanged."""
    latest = F.max_by(F.struct("version", "schema_id", "schema"), "version")
    return (schemas.groupBy("subject").agg(latest.alias("r"))
            .select("subject", "r.version", "r.schema_id", "r.schema"))


def schema_ids(schemas: DataFrame, subject: str, version: int | None = None) -> int:
    """The schema id of a subject's given version, or of its latest version."""
    rows = schemas.where(F.col("subject") == subject)
    if version is not None:
        rows = rows.where(F.col("version") == version)
    row = rows.orderBy(F.col("version").desc()).select("schema_id").first()
    if row is None:
        raise KeyError(f"no schema registered for {subject} version {version}")
    return int(row["schema_id"])


def value_topics(schemas: DataFrame) -> list[str]:
    """Topics that have value schemas registered (subjects ``<topic>-value``)."""
    subjects = [r["subject"] for r in schemas.select("subject").distinct().collect()]
    return sorted(s[: -len("-value")] for s in subjects if s.endswith("-value"))


def layouts(schemas: DataFrame, subject: str, skip_unsupported: bool = False) -> dict[int, Layout]:
    """Record layout of every schema id registered under a subject.

    When an id is registered for several versions the latest version's text wins. A
    schema the flat-record reader does not support raises ``ValueError``, or is left
    out with ``skip_unsupported`` (its messages then count as of an unknown schema).
    """
    rows = (schemas.where(F.col("subject") == subject)
            .select("version", "schema_id", "schema").collect())
    chosen: dict[int, tuple[int, str]] = {}
    for r in rows:
        if r["schema_id"] not in chosen or r["version"] > chosen[r["schema_id"]][0]:
            chosen[r["schema_id"]] = (r["version"], r["schema"])
    out = {}
    for sid, (_, text) in chosen.items():
        try:
            out[sid] = layout_from_schema(text)
        except ValueError:
            if not skip_unsupported:
                raise
    return out


def versions(schemas: DataFrame, subject: str) -> list[tuple[int, Layout]]:
    """(version, layout) of every version of a subject that the flat-record reader supports,
    latest first."""
    rows = schemas.where(F.col("subject") == subject).orderBy(F.col("version").desc()).select("version", "schema").collect()
    found = []
    for version, text in rows:
        try:
            found.append((version, layout_from_schema(text)))
        except ValueError:
            continue
    return found


def layout_of(schemas: DataFrame, subject: str, version: int | None = None) -> tuple[int, Layout]:
    """(schema id, layout) of a subject's given version, or of its latest version."""
    sid = schema_ids(schemas, subject, version)
    rows = schemas.where((F.col("subject") == subject) & (F.col("schema_id") == sid))
    if version is not None:
        rows = rows.where(F.col("version") == version)
    text = rows.orderBy(F.col("version").desc()).select("schema").first()["schema"]
    return sid, layout_from_schema(text)
