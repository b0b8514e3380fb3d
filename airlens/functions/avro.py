"""Avro binary encoding and decoding of flat string records, as column expressions.

The message records are flat lists of strings, optionally followed by a
``["null", "string"]`` union. For such records the Avro body is simple: each
string is its UTF-8 byte length as a zig-zag varint followed by the bytes, and
a union is the branch index as a varint (``0x00`` null, ``0x02`` second branch)
followed by the branch value. Encoding is expressed with built-in functions
(``octet_length``, shifts, ``hex``/``unhex``, ``concat``), so it runs inside
generated code and needs no extra jar. Decoding is a short sequential walk over
length prefixes, which column expressions cannot state without re-expanding every
earlier position; it runs on executors over Arrow batches, one field of all rows at a
time (see ``airlens.operators.messages.decode``).

A message value is framed as byte ``0x00``, the schema id in 4 big-endian bytes,
then the body.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "string"
OPTIONAL_STRING = "optional_string"

# Varints longer than this are rejected: five bytes already cover lengths up to 2^34.
MAX_VARINT_BYTES = 5


@dataclass(frozen=True)
class Layout:
    """The field names and kinds of one record schema, in wire order."""

    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]


def layout_from_schema(schema_text: str) -> Layout:
    """Read an Avro record schema (JSON text) into a Layout.

    Only string fields and ``["null", "string"]`` unions are supported; any other
    field type raises ``ValueError``.
    """
    schema = json.loads(schema_text)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    fields = []
    for field in schema["fields"]:
        kind = field["type"]
        if kind == "string":
            fields.append((field["name"], STRING))
        elif isinstance(kind, list) and kind == ["null", "string"]:
            fields.append((field["name"], OPTIONAL_STRING))
        else:
            raise ValueError(f"unsupported field type for {field['name']}: {kind!r}")
    return Layout(tuple(fields))


# ---------------------------------------------------------------- encoding


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _varint_sql(length: str) -> str:
    """SQL for the zig-zag varint bytes of a non-negative length (up to MAX_VARINT_BYTES bytes)."""
    z = f"(CAST({length} AS BIGINT) * 2)"
    parts = []
    for k in range(MAX_VARINT_BYTES):
        group = f"(shiftright({z}, {7 * k}) & 127)"
        more = f"shiftright({z}, {7 * (k + 1)}) > 0"
        byte = f"lpad(hex(CASE WHEN {more} THEN {group} | 128 ELSE {group} END), 2, '0')"
        parts.append(byte if k == 0 else f"CASE WHEN shiftright({z}, {7 * k}) > 0 THEN {byte} ELSE '' END")
    return f"unhex(concat({', '.join(parts)}))"


def _string_sql(column: str) -> str:
    raw = f"CAST({_q(column)} AS BINARY)"
    return f"concat({_varint_sql(f'octet_length({raw})')}, {raw})"


def _field_sql(column: str, kind: str) -> str:
    if kind == STRING:
        return _string_sql(column)
    return f"CASE WHEN {_q(column)} IS NULL THEN X'00' ELSE concat(X'02', {_string_sql(column)}) END"


def encode_string(column: str) -> Column:
    """Avro encoding of a non-null string column: varint byte length, then the UTF-8 bytes."""
    return F.expr(_string_sql(column))


def encode_optional_string(column: str) -> Column:
    """Avro encoding of a ``["null", "string"]`` union column."""
    return F.expr(_field_sql(column, OPTIONAL_STRING))


def encode_record(layout: Layout) -> Column:
    """Avro body of one record from the same-named columns, fields in layout order.

    The whole body is one SQL expression, so it crosses to the JVM in a single call.
    """
    return F.expr("concat(" + ", ".join(_field_sql(n, k) for n, k in layout.fields) + ")")


def frame(schema_id: int, body: Column) -> Column:
    """Prefix an Avro body with the magic byte and the 4-byte big-endian schema id."""
    if not 0 <= schema_id < 2**31:
        raise ValueError("schema id must be a non-negative 32-bit integer")
    return F.concat(F.unhex(F.lit("00" + format(schema_id, "08X"))), body)


# ---------------------------------------------------------------- decoding

# Avro longs take at most ten varint bytes.
MAX_LONG_BYTES = 10


def _read_long(buf: bytes, pos: int) -> tuple[int | None, int]:
    """Zig-zag varint at pos: (value, next position), or (None, pos) when malformed."""
    z = shift = 0
    for k in range(MAX_LONG_BYTES):
        if pos + k >= len(buf):
            return None, pos
        b = buf[pos + k]
        z |= (b & 0x7F) << shift
        if b < 0x80:
            return (z >> 1) ^ -(z & 1), pos + k + 1
        shift += 7
    return None, pos


def decode_frame(value: bytes | None, layouts: dict[int, Layout]) -> tuple[int | None, str | None, dict]:
    """Check and decode one framed value: (schema id, reject reason or None, fields).

    Reasons, first that applies: ``null``, ``short`` (under 5 bytes), ``magic`` (byte 0
    not 0), ``unknown_schema`` (id not in ``layouts``), ``utf8`` (the record's structure
    holds but a string is not UTF-8) and ``body`` (truncated, negative or overlong
    lengths, a bad union branch, or bytes left over).
    """
    if value is None:
        return None, "null", {}
    if not isinstance(value, bytes):
        value = bytes(value)
    size = len(value)
    if size < 5:
        return None, "short", {}
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if value[0] != 0:
        return sid, "magic", {}
    layout = layouts.get(sid)
    if layout is None:
        return sid, "unknown_schema", {}
    pos, fields, utf8_ok = 5, {}, True
    for name, kind in layout.fields:
        if kind == OPTIONAL_STRING:
            # The branch index of a two-branch union is the single byte 0x00 or 0x02.
            branch = value[pos] if pos < size else None
            pos += 1
            if branch == 0:
                fields[name] = None
                continue
            if branch != 2:
                return sid, "body", {}
        if pos >= size:
            return sid, "body", {}
        first = value[pos]
        if first < 0x80:
            # Lengths under 64 bytes, almost every field, take one varint byte.
            n, pos = (first >> 1) ^ -(first & 1), pos + 1
        else:
            n, pos = _read_long(value, pos)
            if n is None:
                return sid, "body", {}
        end = pos + n
        if n < 0 or end > size:
            return sid, "body", {}
        try:
            fields[name] = value[pos:end].decode("utf-8")
        except UnicodeDecodeError:
            utf8_ok = False
        pos = end
    if pos != size:
        return sid, "body", {}
    if not utf8_ok:
        return sid, "utf8", {}
    return sid, None, fields


def _read_longs(data: np.ndarray, pos: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The zig-zag varint of each row at pos: (values, next positions, whether well-formed)."""
    z, pos, ok = np.zeros(len(pos), np.int64), pos.copy(), np.zeros(len(pos), bool)
    rows = np.arange(len(pos))
    for k in range(MAX_LONG_BYTES):
        rows = rows[pos[rows] < end[rows]]
        if not len(rows):
            break
        byte = data[pos[rows]].astype(np.int64)
        pos[rows] += 1
        if k == MAX_LONG_BYTES - 1:
            # Any bit here makes a number beyond every possible length.
            ok[rows[byte == 0]] = True
            break
        z[rows] |= (byte & 0x7F) << (7 * k)
        ok[rows[byte < 0x80]] = True
        rows = rows[byte >= 0x80]
    return (z >> 1) ^ -(z & 1), pos, ok


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value per row, copied from its range of the data."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    picked = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(picked)])


def _is_utf8(value: bytes) -> bool:
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return False
    return True


def _utf8(strings: pa.Array) -> np.ndarray:
    """Whether each value is UTF-8; values are looked at singly only if one is not."""
    try:
        strings.cast(pa.large_string())
    except pa.ArrowInvalid:
        return np.array([_is_utf8(x) for x in strings.to_pylist()], bool)
    return np.ones(len(strings), bool)


def decode_frames(values: pa.Array, topics: pa.Array, layouts: dict[str, dict[int, Layout]],
                  fields: list[str]) -> list[pa.Array]:
    """``decode_frame`` for a whole batch: schema ids, reasons and one array per field.

    Values are grouped by topic and schema id; each field's length prefixes are then read
    for all rows of the group at once."""
    n = len(values)
    values = values.cast(pa.large_binary())
    null = values.is_null().to_numpy(zero_copy_only=False)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    begin, end = offsets[:-1], offsets[1:]

    framed = np.flatnonzero(~null & (end - begin >= 5))
    ids = np.zeros(n, np.int32)
    ids[framed] = data[begin[framed, None] + np.arange(1, 5)].copy().view(">i4")[:, 0]
    reason = np.full(n, "short", object)
    reason[null] = "null"
    magic = data[begin[framed]] != 0
    reason[framed] = np.where(magic, "magic", "unknown_schema")
    no_id = np.ones(n, bool)
    no_id[framed] = False

    readable = framed[~magic]
    starts, lengths = ({f: np.zeros(n, np.int64) for f in fields} for _ in range(2))
    missing = {f: np.ones(n, bool) for f in fields}
    topic_codes = topics.dictionary_encode()
    codes = topic_codes.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    for code, topic in enumerate(topic_codes.dictionary.to_pylist()):
        for sid, layout in layouts.get(topic, {}).items():
            rows = readable[(codes[readable] == code) & (ids[readable] == sid)]
            reason[rows] = "body"
            pos, found = begin[rows] + 5, []
            for name, kind in layout.fields:
                present = np.ones(len(rows), bool)
                if kind == OPTIONAL_STRING:
                    inside = pos < end[rows]
                    branch = np.full(len(rows), 1, np.uint8)
                    branch[inside] = data[pos[inside]]
                    present, ok = branch == 2, (branch == 0) | (branch == 2)
                    rows, pos, present = rows[ok], pos[ok] + 1, present[ok]
                    found = [(f, a[ok], b[ok], c[ok]) for f, a, b, c in found]
                size, after, ok = _read_longs(data, pos, end[rows])
                size, after = np.where(present, size, 0), np.where(present, after, pos)
                ok = ~present | (ok & (size >= 0) & (size <= end[rows] - after))
                rows, pos = rows[ok], (after + size)[ok]
                found = [(f, a[ok], b[ok], c[ok]) for f, a, b, c in found] + [(name, after[ok], size[ok], present[ok])]
            whole = pos == end[rows]
            rows, valid = rows[whole], np.ones(int(whole.sum()), bool)
            found = [(f, a[whole], b[whole], c[whole]) for f, a, b, c in found]
            for _, start, size, _ in found:
                valid &= _utf8(_slices(data, start, size))
            reason[rows] = np.where(valid, None, "utf8")
            for name, start, size, present in found:
                if name in missing:
                    kept = valid & present
                    starts[name][rows[kept]], lengths[name][rows[kept]] = start[kept], size[kept]
                    missing[name][rows[kept]] = False
    texts = []
    for f in fields:
        text = _slices(data, starts[f], lengths[f]).cast(pa.string())
        texts.append(pc.if_else(pa.array(missing[f]), pa.scalar(None, pa.string()), text))
    return [pa.array(ids, mask=no_id), pa.array(reason, pa.string()), *texts]
