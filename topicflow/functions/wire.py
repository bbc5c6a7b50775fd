"""Vectorised decoding of Avro and Protobuf record bodies inside Arrow batches.

Spark's own ``from_avro`` / ``from_protobuf`` need connector jars that are
not always on the classpath, and ``from_avro`` accepts trailing garbage
after a record. These decoders run inside ``mapInArrow``: each Arrow batch of
values is decoded with numpy array operations over all rows at once (a
cursor per row, advanced field by field), so there is no per-row Python
loop.

Only flat records of ``string``, ``int`` and ``long`` fields are supported,
which is every schema of the topics this package handles. Strings come back
as raw bytes; callers turn them into text in the JVM.
"""
from __future__ import annotations

import sys
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

# Ship this module's code inside the UDFs themselves, so executors need no
# installed copy of the package.
try:
    from pyspark import cloudpickle as _cloudpickle
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

_SPARK_TYPES = {"string": T.BinaryType(), "int": T.IntegerType(), "long": T.LongType()}
_U64_7F = np.uint64(0x7F)
_U64_1 = np.uint64(1)


class _Cursor:
    """Per-row read positions over the bytes of a binary Arrow array."""

    def __init__(self, arr: pa.Array, skip: int):
        n = len(arr)
        arr = arr.cast(pa.large_binary())
        bufs = arr.buffers()
        offs = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset: arr.offset + n + 1]
        self.data = (np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None
                     else np.zeros(0, np.uint8))
        valid = np.asarray(arr.is_valid())
        self.end = offs[1:].copy()
        self.pos = offs[:-1] + skip
        self.ok = valid & (self.pos <= self.end)
        self.n = n

    def take(self, rows: np.ndarray) -> "_Cursor":
        """Cursor over some of the rows."""
        few = copy(self)
        few.end, few.pos, few.ok, few.n = self.end[rows], self.pos[rows], self.ok[rows], len(rows)
        return few

    def varint(self, live: np.ndarray, max_bytes: int) -> np.ndarray:
        """Read one base-128 varint on every ``live`` row; rows that run past
        their end or exceed ``max_bytes`` are marked not ok."""
        val = np.zeros(self.n, np.uint64)
        active = live & self.ok
        for j in range(max_bytes):
            if not active.any():
                break
            inside = self.pos < self.end
            self.ok &= ~(active & ~inside)
            active &= inside
            idx = np.where(active, self.pos, 0)
            b = np.where(active, self.data[idx] if len(self.data) else 0, 0).astype(np.uint64)
            val |= (b & _U64_7F) << np.uint64(7 * j)
            self.pos = np.where(active, self.pos + 1, self.pos)
            active &= b >= 0x80
        # still wanting more bytes after max_bytes: malformed
        self.ok &= ~active
        return val

    def span(self, live: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Claim ``length`` bytes on every live row; returns (start, length)."""
        live = live & self.ok
        room = (self.end - self.pos).astype(np.uint64)
        fits = length <= room
        self.ok &= ~(live & ~fits)
        live &= fits
        ln = np.where(live, length, 0).astype(np.int64)
        start = self.pos.copy()
        self.pos = self.pos + ln
        return start, ln


def _zigzag(u: np.ndarray) -> np.ndarray:
    return ((u >> _U64_1) ^ (np.uint64(0) - (u & _U64_1))).view(np.int64)


def _binary_column(data, start, length, valid) -> pa.Array:
    n = len(start)
    length = np.where(valid, length, 0).astype(np.int64)
    offs = np.zeros(n + 1, np.int64)
    np.cumsum(length, out=offs[1:])
    total = int(offs[-1])
    if total:
        idx = np.repeat(start - offs[:-1], length) + np.arange(total, dtype=np.int64)
        body = data[idx]
    else:
        body = np.zeros(0, np.uint8)
    mask = pa.py_buffer(np.packbits(valid.astype(np.uint8), bitorder="little"))
    arr = pa.Array.from_buffers(pa.large_binary(), n,
                                [mask, pa.py_buffer(offs), pa.py_buffer(body)])
    return arr.cast(pa.binary())


def _numeric_column(values, valid, pa_type) -> pa.Array:
    return pa.array(values, type=pa_type, mask=~valid)


def decode_avro_bodies(values: pa.Array, ids: pa.Array, writers: dict, reader: list) -> pa.StructArray:
    """Decode Avro binary bodies (after a 5-byte frame header).

    ``writers`` maps schema id -> [(field, type), ...] in writer order;
    ``reader`` is the [(field, type), ...] projection to return, matched by
    name. A row is ``ok`` when its id is in ``writers`` and the body decodes
    completely with nothing left over.
    """
    cur = _Cursor(values, 5)
    n = cur.n
    id_arr = np.asarray(ids.fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)
    known = np.zeros(n, bool)
    out = {}
    for name, typ in reader:
        if typ == "string":
            out[name] = [np.zeros(n, np.int64), np.zeros(n, np.int64)]
        else:
            out[name] = np.zeros(n, np.int64)
    for sid, fields in writers.items():
        live = id_arr == sid
        if not live.any():
            continue
        known |= live
        for name, typ in fields:
            if typ == "string":
                ln = _zigzag(cur.varint(live, 10))
                neg = live & (ln < 0)
                cur.ok &= ~neg
                start, ln = cur.span(live, np.where(ln < 0, 0, ln).astype(np.uint64))
                if name in out:
                    out[name][0] = np.where(live, start, out[name][0])
                    out[name][1] = np.where(live, ln, out[name][1])
            elif typ == "int":
                u = cur.varint(live, 5) & np.uint64(0xFFFFFFFF)
                v = ((u >> _U64_1) ^ (np.uint64(0) - (u & _U64_1))) & np.uint64(0xFFFFFFFF)
                v = v.astype(np.uint32).view(np.int32).astype(np.int64)
                if name in out:
                    out[name] = np.where(live, v, out[name])
            elif typ == "long":
                v = _zigzag(cur.varint(live, 10))
                if name in out:
                    out[name] = np.where(live, v, out[name])
            else:
                raise ValueError(f"unsupported Avro field type {typ!r}")
    ok = cur.ok & known & (cur.pos == cur.end)
    arrays = [pa.array(ok, type=pa.bool_())]
    names = ["ok"]
    for name, typ in reader:
        names.append(name)
        if typ == "string":
            arrays.append(_binary_column(cur.data, out[name][0], out[name][1], ok))
        elif typ == "int":
            arrays.append(_numeric_column(out[name].astype(np.int32), ok, pa.int32()))
        else:
            arrays.append(_numeric_column(out[name], ok, pa.int64()))
    return pa.StructArray.from_arrays(arrays, names=names)


def _read_proto(cur: _Cursor, vals: dict, fields: dict) -> None:
    """Read fields into ``vals`` until every row ends or fails. Once few rows
    are left, only those go on, so one long record costs a batch nothing."""
    live = cur.ok & (cur.pos < cur.end)
    while live.any():
        if 4 * live.sum() < cur.n:
            at = np.flatnonzero(live)
            few = cur.take(at)
            own = {num: [x[at] for x in v] if isinstance(v, list) else v[at] for num, v in vals.items()}
            _read_proto(few, own, fields)
            cur.ok[at], cur.pos[at] = few.ok, few.pos
            for num, v in own.items():
                for whole, part in zip(vals[num], v) if isinstance(v, list) else [(vals[num], v)]:
                    whole[at] = part
            return
        tag = cur.varint(live, 10)
        live &= cur.ok
        fnum = (tag >> np.uint64(3)).astype(np.int64)
        wt = (tag & np.uint64(7)).astype(np.int64)
        bad = live & ((fnum == 0) | (wt == 3) | (wt == 4) | (wt > 5))
        cur.ok &= ~bad
        live &= ~bad
        w0 = live & (wt == 0)
        if w0.any():
            v = cur.varint(w0, 10)
            w0 &= cur.ok
            for num, (name, typ) in fields.items():
                if typ == "string":
                    continue
                hit = w0 & (fnum == num)
                if typ == "int":
                    vv = (v & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32).astype(np.int64)
                else:
                    vv = v.view(np.int64)
                vals[num] = np.where(hit, vv, vals[num])
        w2 = live & (wt == 2)
        if w2.any():
            ln = cur.varint(w2, 10)
            start, ln = cur.span(w2, ln)
            w2 &= cur.ok
            for num, (name, typ) in fields.items():
                if typ != "string":
                    continue
                hit = w2 & (fnum == num)
                vals[num][0] = np.where(hit, start, vals[num][0])
                vals[num][1] = np.where(hit, ln, vals[num][1])
        for wtype, width in ((1, 8), (5, 4)):
            w = live & (wt == wtype)
            if w.any():
                cur.span(w, np.full(cur.n, width, np.uint64))
        live = cur.ok & (cur.pos < cur.end)


def decode_proto_bodies(values: pa.Array, fields: dict, skip: int = 6) -> pa.StructArray:
    """Decode proto3 bodies (after the 5-byte header and 1 index byte).

    ``fields`` maps field number -> (name, type) for the fields to return;
    types are ``long`` (int64), ``int`` (int32, low 32 bits kept) and
    ``string``. Fields may come in any order, the last of a repeated field
    wins, unknown fields are skipped and absent fields are 0 or ''.
    """
    cur = _Cursor(values, skip)
    n = cur.n
    vals = {}
    for num, (name, typ) in fields.items():
        vals[num] = [np.zeros(n, np.int64), np.zeros(n, np.int64)] if typ == "string" else np.zeros(n, np.int64)
    _read_proto(cur, vals, fields)
    ok = cur.ok.copy()
    arrays = [pa.array(ok, type=pa.bool_())]
    names = ["ok"]
    for num, (name, typ) in fields.items():
        names.append(name)
        if typ == "string":
            arrays.append(_binary_column(cur.data, vals[num][0], vals[num][1], ok))
        elif typ == "int":
            arrays.append(_numeric_column(vals[num].astype(np.int32), ok, pa.int32()))
        else:
            arrays.append(_numeric_column(vals[num], ok, pa.int64()))
    return pa.StructArray.from_arrays(arrays, names=names)


def _struct_type(fields) -> T.StructType:
    return T.StructType([T.StructField("ok", T.BooleanType())] +
                        [T.StructField(name, _SPARK_TYPES[typ]) for name, typ in fields])


def with_decoded_bodies(df, value_col: str, id_col: str | None, decode, fields, out_col: str = "_body"):
    """Append ``out_col`` (struct<ok, fields...>) decoded from ``value_col``
    (and ``id_col``) with one Arrow pass over each partition.

    ``mapInArrow`` is a plan node of its own: filters on the decoded fields
    stay above it, so each record is decoded exactly once, and the node is
    deterministic, so Spark can reuse exchanges computed from its output.
    Other columns pass through unchanged.
    """
    out_type = _struct_type(fields)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out_col, out_type)])
    names = list(df.columns)

    def run(batches):
        for batch in batches:
            values = batch.column(names.index(value_col))
            if id_col is None:
                body = decode(values)
            else:
                body = decode(values, batch.column(names.index(id_col)))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [body],
                                             names=names + [out_col])

    return df.mapInArrow(run, schema)
