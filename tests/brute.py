"""Plain per-record Python versions of the wire formats, used only as a
brute-force cross-check of the Spark jobs on small inputs."""
from __future__ import annotations

import json

USER_IDS = {1: ["name", "favorite_number", "favorite_color"],
            5: ["name", "favorite_number", "favorite_color", "nickname"]}
USER_TYPES = {"name": "string", "favorite_number": "int", "favorite_color": "string",
              "nickname": "string"}
MOVIE_FIELDS = ["movie_id", "title", "release_year"]
MOVIE_TYPES = {"movie_id": "long", "title": "string", "release_year": "int"}


class Bad(Exception):
    pass


def read_varint(b: bytes, i: int, max_bytes: int = 10):
    val = 0
    for j in range(max_bytes):
        if i >= len(b):
            raise Bad("eof")
        c = b[i]
        i += 1
        val |= (c & 0x7F) << (7 * j)
        if c < 0x80:
            return val, i
    raise Bad("varint too long")


def zigzag(u: int, bits: int) -> int:
    u &= (1 << bits) - 1
    v = (u >> 1) ^ -(u & 1)
    return v


def avro_decode(body: bytes, fields, types):
    i = 0
    out = {}
    for f in fields:
        t = types[f]
        if t == "string":
            n, i = read_varint(body, i)
            n = zigzag(n, 64)
            if n < 0 or i + n > len(body):
                raise Bad("len")
            out[f] = body[i:i + n].decode("utf-8", "replace")
            i += n
        elif t == "int":
            u, i = read_varint(body, i, 5)
            out[f] = zigzag(u & 0xFFFFFFFF, 32)
        else:
            u, i = read_varint(body, i, 10)
            out[f] = zigzag(u, 64)
    if i != len(body):
        raise Bad("trailing")
    return out


def proto_decode(body: bytes):
    out = {"movie_id": 0, "title": "", "release_year": 0}
    i = 0
    while i < len(body):
        tag, i = read_varint(body, i)
        field, wt = tag >> 3, tag & 7
        if field == 0:
            raise Bad("field 0")
        if wt == 0:
            v, i = read_varint(body, i)
            if field == 1:
                out["movie_id"] = v - (1 << 64) if v >= 1 << 63 else v
            elif field == 3:
                v &= 0xFFFFFFFF
                out["release_year"] = v - (1 << 32) if v >= 1 << 31 else v
        elif wt == 2:
            n, i = read_varint(body, i)
            if i + n > len(body):
                raise Bad("len")
            chunk = body[i:i + n]
            i += n
            if field == 2:
                try:
                    out["title"] = chunk.decode("utf-8")
                except UnicodeDecodeError as e:
                    raise Bad("utf8") from e
        elif wt == 1:
            i += 8
        elif wt == 5:
            i += 4
        else:
            raise Bad("wire type")
        if i > len(body):
            raise Bad("eof")
    return out


def frame_status(value, registry_ids, own_ids, proto=False):
    """Return (status, schema_id, fields)."""
    if value is None:
        return "tombstone", None, None
    value = bytes(value)
    sid = int.from_bytes(value[1:5], "big", signed=True) if len(value) >= 5 else None
    if len(value) < (6 if proto else 5):
        return "short", sid, None
    if value[0] != 0:
        return "bad_magic", sid, None
    if sid not in registry_ids:
        return "unknown_schema", sid, None
    if sid not in own_ids or (proto and value[5] != 0):
        return "wrong_schema", sid, None
    try:
        if proto:
            return "ok", sid, proto_decode(value[6:])
        if sid in USER_IDS:
            return "ok", sid, avro_decode(value[5:], USER_IDS[sid], USER_TYPES)
        return "ok", sid, avro_decode(value[5:], MOVIE_FIELDS, MOVIE_TYPES)
    except Bad:
        return "bad_body", sid, None


def zz_varint(n: int, bits: int = 64) -> bytes:
    u = ((n << 1) ^ (n >> (bits - 1))) & ((1 << 64) - 1)
    return varint(u)


def varint(u: int) -> bytes:
    u &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = u & 0x7F
        u >>= 7
        if u:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def avro_string(s: str) -> bytes:
    b = s.encode("utf-8")
    return zz_varint(len(b)) + b


def proto_movie(movie_id: int, title: str, year: int) -> bytes:
    out = b""
    if movie_id:
        out += b"\x08" + varint(movie_id)
    if title:
        t = title.encode("utf-8")
        out += b"\x12" + varint(len(t)) + t
    if year:
        out += b"\x18" + varint(year)
    return out


def utf8(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def compact_json(obj) -> str:
    return json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
