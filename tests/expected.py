"""Brute-force, per-record Python models of the jobs, computed straight from
their definitions on small inputs, to cross-check the Spark plans."""
from __future__ import annotations

import collections
import datetime
import json
import re

import pyarrow.parquet as pq

from brute import (MOVIE_FIELDS, MOVIE_TYPES, USER_IDS, USER_TYPES, Bad, avro_decode, avro_string, compact_json,
                   frame_status, proto_movie, utf8, zz_varint)

REGISTRY_IDS = {1, 2, 3, 4, 5, 6}
OWN = {"avro-users": ({1, 5}, False), "avro-movies": ({3}, False), "proto-movies-in": ({4, 6}, True)}
TABLES = {"avro-users": "user_topic", "favorite-updates": "update_topic", "avro-movies": "movie_topic",
          "proto-movies-in": "proto_movie_topic", "text-lines": "text_topic"}


def wrap(x: int) -> int:
    return (x + 2 ** 31) % 2 ** 32 - 2 ** 31


def be32(n: int) -> bytes:
    return (n & 0xFFFFFFFF).to_bytes(4, "big")


def be64(n: int) -> bytes:
    return (n & 0xFFFFFFFFFFFFFFFF).to_bytes(8, "big")


def long_key(k):
    if k is None or len(k) != 8:
        return None
    return int.from_bytes(k, "big", signed=True)


def tokens(s: str):
    if s == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def valid_utf8(b: bytes) -> bool:
    try:
        b.decode()
    except UnicodeDecodeError:
        return False
    return True


def naive(time):
    return time.replace(tzinfo=None)


def strict_object(text: str, fields: dict):
    """The line as an object if it is strict JSON with all fields; None otherwise."""
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def refuse(constant):
        raise ValueError(constant)

    try:
        obj = json.loads(text.strip(), object_pairs_hook=once, parse_constant=refuse)
    except ValueError:
        return None
    bits = {"int": 31, "long": 63}
    if isinstance(obj, dict) and all(
            isinstance(obj.get(f), str) if t == "string" else type(obj.get(f)) is int and -(1 << bits[t]) <= obj[f] < 1 << bits[t]
            for f, t in fields.items()):
        return obj
    return None


class Model:
    def __init__(self, root: str):
        self.root = root
        self.raw = {}
        self.records = {}
        for topic, table in TABLES.items():
            rows = pq.read_table(f"{root}/{table}.parquet").to_pylist()
            self.raw[table] = rows
            seen = {}
            for r in rows:
                seen.setdefault((r["partition"], r["offset"]), r)
            self.records[table] = [seen[k] for k in sorted(seen, key=lambda k: (k[1], k[0]))]
        self.console = pq.read_table(f"{root}/console_lines.parquet").to_pylist()
        self._users = None

    # decoded views, in log order (offset, partition)
    def users(self):
        if self._users is None:
            out = []
            for r in self.records["user_topic"]:
                st, sid, f = frame_status(r["value"], REGISTRY_IDS, {1, 5})
                out.append(dict(r, status=st, schema_id=sid, f=f, key_text=utf8(r["key"])))
            self._users = out
        return self._users

    def movies(self):
        out = []
        for r in self.records["movie_topic"]:
            st, sid, f = frame_status(r["value"], REGISTRY_IDS, {3})
            out.append(dict(r, status=st, schema_id=sid, f=f))
        return out

    def proto_movies(self):
        out = []
        for r in self.records["proto_movie_topic"]:
            st, sid, f = frame_status(r["value"], REGISTRY_IDS, {4, 6}, proto=True)
            out.append(dict(r, status=st, schema_id=sid, f=f))
        return out

    # ---- queries -------------------------------------------------------
    def user_sums(self):
        t = collections.defaultdict(int)
        for u in self.users():
            if u["status"] == "ok":
                t[u["f"]["name"]] += u["f"]["favorite_number"]
        return [(k, wrap(v)) for k, v in t.items()]

    def wrap_int32(self):
        t = collections.defaultdict(int)
        for u in self.users():
            if u["status"] == "ok":
                t[u["f"]["name"]] += u["f"]["favorite_number"]
        return [(k, v, wrap(v)) for k, v in t.items()]

    def reduce_by_key(self):
        t = collections.defaultdict(int)
        for u in self.users():
            if u["status"] == "ok" and u["key_text"] is not None:
                t[u["key_text"]] += u["f"]["favorite_number"]
        return [(k, wrap(v)) for k, v in t.items()]

    def console_objects(self, topic, fields):
        """Valid console lines of a topic as objects."""
        return [obj for r in self.console if r["target_topic"] == topic and (obj := strict_object(r["line"], fields)) is not None]

    def console_to_user_sums(self):
        old, new, total = collections.Counter(), collections.Counter(), collections.Counter()
        for u in self.users():
            if u["status"] == "ok":
                old[u["f"]["name"]] += 1
                total[u["f"]["name"]] += u["f"]["favorite_number"]
        for obj in self.console_objects("avro-users", {"name": "string", "favorite_number": "int", "favorite_color": "string"}):
            new[obj["name"]] += 1
            total[obj["name"]] += obj["favorite_number"]
        return [(name, old[name], new[name], wrap(total[name])) for name in old | new]

    def resume_user_sums(self, stop=datetime.datetime(2026, 3, 17)):
        position = {}
        for r in self.records["user_topic"]:
            if naive(r["timestamp"]) >= stop:
                position[r["partition"]] = min(position.get(r["partition"], r["offset"]), r["offset"])
        first, second, total = {}, collections.Counter(), collections.Counter()
        for u in self.users():
            if u["status"] == "ok":
                name, number = u["f"]["name"], u["f"]["favorite_number"]
                total[name] += number
                if u["offset"] < position.get(u["partition"], 1 << 62):
                    first[name] = first.get(name, 0) + number
                else:
                    second[name] += 1
        return [(n, wrap(first[n]) if n in first else None, second[n], wrap(t)) for n, t in total.items()]

    def dead_letter_replay(self):
        out = []
        for topic, table, sid, fields in (
                ("avro-users", "user_topic", 1, {"name": "string", "favorite_number": "int", "favorite_color": "string"}),
                ("avro-movies", "movie_topic", 3, {"movie_id": "long", "title": "string", "release_year": "int"})):
            for r in self.records[table]:
                try:
                    text = (r["value"] or b"").decode()
                except UnicodeDecodeError:
                    continue
                obj = strict_object(text, fields)
                if obj is not None:
                    body = b"".join(avro_string(obj[f]) if t == "string" else zz_varint(obj[f]) for f, t in fields.items())
                    out.append((topic, r["partition"], r["offset"], r["key"], b"\0" + be32(sid) + body, r["timestamp"]))
        return out

    def movie_feed_comparison(self):
        current = {}
        for feed, movies in ((0, self.movies()), (1, self.proto_movies())):
            for m in movies:
                key = long_key(m["key"])
                if key is not None and m["status"] in ("ok", "tombstone"):
                    f = m["f"]
                    current.setdefault(key, [None, None])[feed] = f and (f["movie_id"], f["title"], f["release_year"])
        return [(key, "only_avro" if p is None else "only_proto" if a is None else "same" if a == p else "different", a, p)
                for key, (a, p) in current.items() if a or p]

    def favorite_history(self):
        out, now = [], {}
        for r in self.records["update_topic"]:
            key, value = utf8(r["key"]), utf8(r["value"])
            if key is None:
                continue
            period = now.get(key)
            if period and period[3] == value:
                period[6] += 1
                continue
            if period:
                period[5] = r["timestamp"]
            now[key] = None if value is None else [r["partition"], r["offset"], key, value, r["timestamp"], None, 1]
            if value is not None:
                out.append(now[key])
        return [tuple(p) for p in out]

    def topic_health_over_time(self):
        n, bad = collections.Counter(), collections.Counter()
        decoded = {"user_topic": self.users(), "movie_topic": self.movies(), "proto_movie_topic": self.proto_movies()}
        for topic, table in TABLES.items():
            for r in decoded.get(table, self.records[table]):
                hour = topic, r["timestamp"].replace(minute=0, second=0, microsecond=0)
                n[hour] += 1
                if "status" in r:
                    bad[hour] += r["status"] not in ("ok", "tombstone")
                else:
                    bad[hour] += not valid_utf8(r["value"] or b"")
        return [(*hour, count, bad[hour]) for hour, count in n.items()]

    def compact_topics(self):
        out = []
        for topic, table in TABLES.items():
            last = {}
            for r in self.records[table]:
                last[r["partition"], r["offset"] if r["key"] is None else r["key"]] = r
            out += [(topic, r["partition"], r["offset"], r["key"], r["value"], r["timestamp"]) for r in last.values()]
        return out

    def erase_deleted_users(self):
        last = {u["key"]: u["status"] for u in self._ok_or_tomb()}
        gone = {key for key, status in last.items() if key is not None and status == "tombstone"}
        return [(u["partition"], u["offset"], u["key"], u["value"], u["timestamp"]) for u in self._ok_or_tomb()
                if u["key"] not in gone and not (u["f"] and u["f"]["name"].encode() in gone)]

    def unknown_schema_match(self):
        schemas = {r["schema_id"]: json.loads(r["schema"])["fields"]
                   for r in pq.read_table(f"{self.root}/schema_registry.parquet").to_pylist() if r["schema_type"] == "AVRO"}
        n, fits = collections.Counter(), collections.Counter()
        for topic, table in (("avro-users", "user_topic"), ("avro-movies", "movie_topic")):
            for r in self.records[table]:
                value = r["value"] or b""
                unknown = int.from_bytes(value[1:5], "big", signed=True)
                if len(value) < 5 or value[0] or unknown in REGISTRY_IDS:
                    continue
                for schema_id, fields in schemas.items():
                    kinds = {f["name"]: "long" if f["type"] == "int" else f["type"] for f in fields}
                    n[topic, unknown, schema_id] += 1
                    try:
                        read = avro_decode(value[5:], kinds, kinds)
                    except Bad:
                        continue
                    fits[topic, unknown, schema_id] += all(
                        f["type"] != "int" or wrap(read[f["name"]]) == read[f["name"]] for f in fields) and not any(
                        "\ufffd" in x for x in read.values() if isinstance(x, str))
        return [(*key, count, fits[key]) for key, count in n.items()]

    def user_profiles(self):
        people = collections.defaultdict(list)
        for u in self._ok_users():
            people[u["f"]["name"].strip(" ").lower()].append(u)
        out = []
        for person, rows in people.items():
            colors = collections.Counter(u["f"]["favorite_color"] for u in rows)
            latest = max(rows, key=lambda u: (u["timestamp"], u["offset"], u["partition"]))
            times = [u["timestamp"] for u in rows]
            out.append((person, len({u["f"]["name"] for u in rows}), len(rows), min(times), max(times),
                        min(colors, key=lambda c: (-colors[c], c)), latest["f"]["favorite_color"]))
        return out

    def user_sums_by_partition(self):
        n = collections.Counter((u["partition"], u["f"]["name"]) for u in self._ok_users())
        partitions, names = collections.Counter(), collections.Counter()
        for (partition, name), count in n.items():
            partitions[partition] += count
            names[name] += count
        return [(p, name, c, c / partitions[p], c / names[name]) for (p, name), c in n.items()]

    def restated_daily_sums(self):
        closed, late, total = {}, collections.Counter(), collections.Counter()
        newest = {}
        for u in self.users():
            day = u["timestamp"].date()
            if u["status"] == "ok":
                key = day, u["f"]["name"]
                total[key] += u["f"]["favorite_number"]
                if newest.get(u["partition"], day) > day:
                    late[key] += 1
                else:
                    closed[key] = closed.get(key, 0) + u["f"]["favorite_number"]
            newest[u["partition"]] = max(newest.get(u["partition"], day), day)
        return [(*key, wrap(closed[key]) if key in closed else None, late[key], wrap(t)) for key, t in total.items()]

    def full_movie_catalog(self):
        last = {}
        for topic, movies in (("avro-movies", self.movies()), ("proto-movies-in", self.proto_movies())):
            for m in movies:
                movie_id = m["f"]["movie_id"] if m["f"] else long_key(m["key"]) if m["status"] == "tombstone" else None
                if movie_id is not None:
                    place = m["timestamp"], m["offset"], m["partition"], topic
                    if movie_id not in last or last[movie_id][0] < place:
                        last[movie_id] = place, m["f"]
        return [(i, f["title"], f["release_year"], place[3]) for i, (place, f) in last.items() if f]

    def user_sum_changelog(self):
        t = collections.defaultdict(int)
        out = []
        for u in self.users():
            if u["status"] == "ok":
                n = u["f"]["name"]
                t[n] += u["f"]["favorite_number"]
                out.append((u["partition"], u["offset"], n, wrap(t[n]), be32(t[n])))
        return out

    def fan_out(self):
        sums = [("sum", p, o, n, t, None, v) for p, o, n, t, v in self.user_sum_changelog()]
        colors = [("color", p, o, k, i, c, v) for p, o, k, i, c, v in self.user_colors()]
        return sums + colors

    def count_by(self):
        c = collections.Counter(u["f"]["favorite_color"] for u in self.users() if u["status"] == "ok")
        return list(c.items())

    def aggregate_changelog(self):
        c = collections.Counter()
        out = []
        for u in self.users():
            if u["status"] == "ok":
                col = u["f"]["favorite_color"]
                c[col] += 1
                out.append((u["partition"], u["offset"], col, c[col]))
        return out

    def avro_decode(self):
        out = []
        for u in self.users():
            f = u["f"] or {}
            out.append((u["partition"], u["offset"], u["key_text"], u["schema_id"], u["status"],
                        f.get("name"), f.get("favorite_number"), f.get("favorite_color")))
        return out

    def _ok_users(self):
        return [u for u in self.users() if u["status"] == "ok"]

    def primitive_encode(self):
        return [(u["partition"], u["offset"], u["f"]["name"].encode(), be32(u["f"]["favorite_number"]))
                for u in self._ok_users()]

    def avro_encode(self):
        out = []
        for u in self._ok_users():
            f = u["f"]
            body = avro_string(f["name"]) + zz_varint(f["favorite_number"], 32) + avro_string(f["favorite_color"])
            out.append((u["partition"], u["offset"], b"\x00" + be32(1) + body))
        return out

    def _user_json(self, u):
        if u["status"] == "tombstone":
            return "null"
        f = u["f"]
        return compact_json({"name": f["name"], "favorite_number": f["favorite_number"],
                             "favorite_color": f["favorite_color"]})

    def topic_export(self):
        return [(u["partition"], u["offset"], (u["key_text"] if u["key_text"] is not None else "null")
                 + "\t" + self._user_json(u))
                for u in self.users() if u["status"] in ("ok", "tombstone")]

    def record_tap(self):
        return [(u["partition"], u["offset"], (u["key_text"] if u["key_text"] is not None else "null")
                 + ": " + self._user_json(u))
                for u in self.users() if u["status"] in ("ok", "tombstone")]

    def _ok_or_tomb(self):
        return [u for u in self.users() if u["status"] in ("ok", "tombstone")]

    def filter_records(self):
        out = []
        for u in self._ok_or_tomb():
            f = u["f"] or {}
            if f.get("favorite_color") != "blue":
                out.append((u["partition"], u["offset"], u["key_text"], f.get("name"),
                            f.get("favorite_number"), f.get("favorite_color")))
        return out

    def null_safe_not_equal(self):
        return [(u["partition"], u["offset"], (u["f"] or {}).get("favorite_color"),
                 (u["f"] or {}).get("favorite_color") != "blue") for u in self._ok_or_tomb()]

    def map_values(self):
        return [(u["partition"], u["offset"], u["key_text"], (u["f"] or {}).get("favorite_number"),
                 (u["f"] or {}).get("favorite_color")) for u in self._ok_or_tomb()]

    def rekey(self):
        return [(u["partition"], u["offset"], u["f"]["name"], u["f"]["favorite_number"])
                for u in self._ok_users()]

    def user_colors(self):
        out = []
        for u in self._ok_or_tomb():
            f = u["f"]
            if f is None:
                out.append((u["partition"], u["offset"], u["key_text"], None, None, None))
            elif f["favorite_color"] != "blue":
                v = b"\x00" + be32(2) + zz_varint(f["favorite_number"], 32) + avro_string(f["favorite_color"])
                out.append((u["partition"], u["offset"], u["key_text"], f["favorite_number"],
                            f["favorite_color"], v))
        return out

    def _keyed_users(self):
        return [u for u in self._ok_or_tomb() if u["key_text"] is not None]

    def table_changelog(self):
        return [(u["partition"], u["offset"], u["key_text"], *(((u["f"] or {}).get(c)) for c in
                 ("name", "favorite_number", "favorite_color"))) for u in self._keyed_users()]

    def user_table(self):
        cur = {}
        for u in self._keyed_users():
            cur[u["key_text"]] = u["f"]
        return [(k, f["name"], f["favorite_number"], f["favorite_color"]) for k, f in cur.items() if f]

    def user_color_count(self):
        cur = {}
        seen = set()
        for u in self._keyed_users():
            cur[u["key_text"]] = u["f"]
            if u["f"]:
                seen.add(u["f"]["favorite_color"])
        c = collections.Counter(f["favorite_color"] for f in cur.values() if f)
        return [(v, c.get(v, 0)) for v in seen]

    # movies
    def long_key_decode(self):
        out = []
        for r in self.records["movie_topic"]:
            k = r["key"]
            st = "null" if k is None else ("ok" if len(k) == 8 else "bad_length")
            out.append((r["partition"], r["offset"], long_key(k), st))
        return out

    def movie_avro_decode(self):
        return [(m["partition"], m["offset"], long_key(m["key"]), m["schema_id"], m["status"],
                 *((m["f"] or {}).get(c) for c in MOVIE_FIELDS)) for m in self.movies()]

    def protobuf_decode(self):
        return [(m["partition"], m["offset"], long_key(m["key"]), m["status"],
                 *((m["f"] or {}).get(c) for c in MOVIE_FIELDS)) for m in self.proto_movies()]

    def protobuf_encode(self):
        return [(m["partition"], m["offset"], b"\x00" + be32(4) + b"\x00" +
                 proto_movie(m["f"]["movie_id"], m["f"]["title"], m["f"]["release_year"]))
                for m in self.proto_movies() if m["status"] == "ok"]

    def proto_movie_export(self):
        out = []
        for m in self.proto_movies():
            if m["status"] != "ok":
                continue
            f = m["f"]
            d = {}
            if f["movie_id"]:
                d["movieId"] = str(f["movie_id"])
            if f["title"]:
                d["title"] = f["title"]
            if f["release_year"]:
                d["releaseYear"] = f["release_year"]
            out.append((m["partition"], m["offset"], compact_json(d)))
        return out

    def _valid_key_movies(self):
        return [m for m in self.movies() if m["status"] in ("ok", "tombstone")
                and (m["key"] is None or len(m["key"]) == 8)]

    def movie_transcode(self):
        return [(m["partition"], m["offset"], m["key"], None if m["f"] is None else
                 b"\x00" + be32(4) + b"\x00" + proto_movie(m["f"]["movie_id"], m["f"]["title"],
                                                          m["f"]["release_year"]))
                for m in self._valid_key_movies()]

    def record_fields(self):
        return [(m["partition"], m["offset"], m["f"]["movie_id"], m["f"]["title"], m["f"]["release_year"],
                 (m["f"]["movie_id"], m["f"]["title"], m["f"]["release_year"]))
                for m in self.movies() if m["status"] == "ok"]

    def map_schema(self):
        return [(m["partition"], m["offset"], long_key(m["key"]), None if m["f"] is None else
                 (m["f"]["movie_id"], m["f"]["title"], m["f"]["release_year"]))
                for m in self._valid_key_movies()]

    def render_record(self):
        out = []
        for m in self._valid_key_movies():
            k = long_key(m["key"])
            v = "null" if m["f"] is None else compact_json(
                {"movie_id": m["f"]["movie_id"], "title": m["f"]["title"], "release_year": m["f"]["release_year"]})
            out.append((m["partition"], m["offset"], ("null" if k is None else str(k)) + ": " + v))
        return out

    def table_scan(self):
        cur = {}
        for r in self.records["movie_topic"]:
            if r["key"] is not None and len(r["key"]) == 8:
                cur[long_key(r["key"])] = r["value"]
        return [(k, v) for k, v in cur.items() if v is not None]

    def _keyed_movies(self):
        return [m for m in self.movies() if m["status"] in ("ok", "tombstone")
                and m["key"] is not None and len(m["key"]) == 8]

    def movie_catalog_upsert(self):
        cur = {}
        for m in self._keyed_movies():
            cur[long_key(m["key"])] = m["f"]
        return [(k, f["movie_id"], f["title"], f["release_year"]) for k, f in cur.items() if f]

    def table_count_by(self):
        cur, seen = {}, set()
        for m in self._keyed_movies():
            cur[long_key(m["key"])] = m["f"]
            if m["f"]:
                seen.add(m["f"]["release_year"])
        c = collections.Counter(f["release_year"] for f in cur.values() if f)
        return [(y, c.get(y, 0)) for y in seen]

    def _count_changelog(self, rows):
        """rows: (partition, offset, key, group or None) in log order."""
        cur = {}
        n = collections.Counter()
        out = []
        for p, o, k, g in rows:
            old = cur.get(k)
            if old is not None:
                n[old] -= 1
                out.append((p, o, 0, old, n[old]))
            if g is not None:
                n[g] += 1
                out.append((p, o, 1, g, n[g]))
            cur[k] = g
        return out

    def retraction_changelog(self):
        return self._count_changelog([(m["partition"], m["offset"], long_key(m["key"]),
                                       m["f"]["release_year"] if m["f"] else None)
                                      for m in self._keyed_movies()])

    # updates
    def _updates(self):
        return [(r["partition"], r["offset"], utf8(r["key"]), utf8(r["value"]))
                for r in self.records["update_topic"]]

    def primitive_decode(self):
        return self._updates()

    def to_table(self):
        cur = {}
        for p, o, k, v in self._updates():
            if k is not None:
                cur[k] = v
        return [(k, v) for k, v in cur.items() if v is not None]

    def value_frequency(self):
        c = collections.Counter(v.lower() for _, _, _, v in self._updates() if v is not None)
        return list(c.items())

    def favorite_count(self):
        cur, seen = {}, set()
        for p, o, k, v in self._updates():
            if k is not None:
                cur[k] = v
                if v is not None:
                    seen.add(v)
        c = collections.Counter(v for v in cur.values() if v is not None)
        return [(v, c.get(v, 0)) for v in seen]

    def favorite_table_changelog(self):
        cur = {}
        out = []
        for p, o, k, v in self._updates():
            if k is None:
                continue
            out.append((p, o, k, v, cur.get(k)))
            cur[k] = v
        return out

    def favorite_count_changelog(self):
        rows = [(p, o, k, v) for p, o, k, v in self._updates() if k is not None]
        return [(p, o, s, v, n, be64(n)) for p, o, s, v, n in self._count_changelog(rows)]

    def stream_and_table(self):
        return [(p, o, k, v) for p, o, k, v in self._updates() if k is not None]

    def stream_and_table_stream(self):
        cur = {}
        for p, o, k, v in self._updates():
            if k is not None:
                cur[k] = v
        return list(cur.items())

    def stream_copy(self):
        return [(r["partition"], r["offset"], r["key"], r["value"], r["timestamp"])
                for r in self.records["update_topic"]]

    def passthrough(self):
        return [(r["partition"], r["offset"], r["key"], r["value"], r["timestamp"])
                for r in self.records["text_topic"]]

    def topic_sink(self):
        out = []
        by_part = collections.defaultdict(list)
        for r in self.records["update_topic"]:
            by_part[r["partition"]].append(r)
        for p, rows in by_part.items():
            for i, r in enumerate(sorted(rows, key=lambda r: r["offset"])):
                out.append((p, i, r["offset"], r["key"], r["value"], r["timestamp"]))
        return out

    # text
    def _lines(self):
        return [(r["partition"], r["offset"], utf8(r["key"]), utf8(r["value"]))
                for r in self.records["text_topic"]]

    def lowercase(self):
        return [(p, o, None if v is None else v.lower()) for p, o, k, v in self._lines()]

    def tokenize(self):
        return [(p, o, None if v is None else tokens(v.lower())) for p, o, k, v in self._lines()]

    def flat_map_values(self):
        return [(p, o, i, k, t) for p, o, k, v in self._lines() if v is not None
                for i, t in enumerate(tokens(v.lower()))]

    def word_count(self):
        c = collections.Counter(t for p, o, k, v in self._lines() if v is not None for t in tokens(v.lower()))
        return list(c.items())

    def word_count_changelog(self):
        c = collections.Counter()
        out = []
        for p, o, k, v in self._lines():
            if v is None:
                continue
            for i, t in enumerate(tokens(v.lower())):
                c[t] += 1
                out.append((p, o, i, t, c[t], be64(c[t])))
        return out

    # whole topics
    def topic_scan(self):
        return [(r["topic"], r["partition"], r["offset"], r["key"], r["value"], r["timestamp"])
                for t in TABLES.values() for r in self.records[t]]

    def end_offsets(self):
        g = collections.defaultdict(list)
        for t in TABLES.values():
            for r in self.records[t]:
                g[(r["topic"], r["partition"])].append(r["offset"])
        return [(t, p, len(o), min(o), max(o), max(o) + 1) for (t, p), o in g.items()]

    def late_record_report(self):
        out = []
        by_tp = collections.defaultdict(list)
        for t in TABLES.values():
            for r in self.records[t]:
                by_tp[(r["topic"], r["partition"])].append(r)
        for (t, p), rows in by_tp.items():
            rows.sort(key=lambda r: r["offset"])
            best, late, worst = None, 0, 0
            for r in rows:
                ts = round(r["timestamp"].timestamp() * 1_000_000)
                if best is not None and ts < best:
                    late += 1
                    worst = max(worst, best - ts)
                best = ts if best is None else max(best, ts)
            out.append((t, p, len(rows), late, worst // 1000))
        return out

    def repeated_updates(self):
        keyed = collections.Counter()
        repeats = collections.Counter()
        for t in TABLES.values():
            last = {}
            for r in sorted(self.records[t], key=lambda r: r["offset"]):
                if r["key"] is None:
                    continue
                k = (r["partition"], r["key"])
                keyed[r["topic"]] += 1
                if k in last and last[k] == r["value"]:
                    repeats[r["topic"]] += 1
                last[k] = r["value"]
        return [(t, keyed[t], repeats[t]) for t in keyed]

    def _framed(self):
        for table, topic in (("user_topic", "avro-users"), ("movie_topic", "avro-movies"),
                             ("proto_movie_topic", "proto-movies-in")):
            own, proto = OWN[topic]
            for r in self.records[table]:
                st, sid, f = frame_status(r["value"], REGISTRY_IDS, own, proto)
                yield r, st, sid

    def frame_validation_report(self):
        c = collections.Counter((r["topic"], st) for r, st, sid in self._framed())
        return [(t, s, n) for (t, s), n in c.items()]

    def dead_letter_records(self):
        return [(r["topic"], r["partition"], r["offset"], r["key"], r["value"], r["timestamp"], st)
                for r, st, sid in self._framed() if st not in ("ok", "tombstone")]

    def schema_usage(self):
        subj = {1: ("avro-users-value", 1), 2: ("avro-colors-value", 1), 3: ("avro-movies-value", 1),
                4: ("proto-movies-value", 1), 5: ("avro-users-value", 2), 6: ("proto-movies-value", 2)}
        c = collections.Counter()
        for r, st, sid in self._framed():
            v = r["value"]
            if v is not None and len(v) >= 5 and v[0] == 0:
                c[(r["topic"], int.from_bytes(v[1:5], "big", signed=True))] += 1
        return [(t, s, *subj.get(s, (None, None)), n) for (t, s), n in c.items()]

    # console
    @staticmethod
    def strict_record(line: str, fields: dict):
        def no_dups(pairs):
            keys = [k for k, _ in pairs]
            if len(keys) != len(set(keys)):
                raise ValueError("duplicate")
            return dict(pairs)

        def no_const(c):
            raise ValueError(c)
        try:
            obj = json.loads(line.strip(), object_pairs_hook=no_dups, parse_constant=no_const)
        except ValueError:
            return None
        if not isinstance(obj, dict):
            return None
        out = {}
        for name, typ in fields.items():
            v = obj.get(name)
            if typ == "string":
                if not isinstance(v, str):
                    return None
            else:
                if not isinstance(v, int) or isinstance(v, bool):
                    return None
                bits = 32 if typ == "int" else 64
                if not -(1 << (bits - 1)) <= v < (1 << (bits - 1)):
                    return None
            out[name] = v
        return out

    def _console(self, topic):
        fields = USER_TYPES if topic == "avro-users" else MOVIE_TYPES
        names = list(USER_IDS[1]) if topic == "avro-users" else MOVIE_FIELDS
        return {n: fields[n] for n in names}

    def json_ingest(self):
        out = []
        for r in self.console:
            t = r["target_topic"]
            rec = self.strict_record(r["line"], self._console(t)) if t in ("avro-users", "avro-movies") else None
            val = None
            if rec is not None:
                if t == "avro-users":
                    val = b"\x00" + be32(1) + avro_string(rec["name"]) + zz_varint(rec["favorite_number"], 32) \
                        + avro_string(rec["favorite_color"])
                else:
                    val = b"\x00" + be32(3) + zz_varint(rec["movie_id"]) + avro_string(rec["title"]) \
                        + zz_varint(rec["release_year"], 32)
            out.append((r["file_name"], r["line_number"], t, rec is not None, val))
        return out

    def keyed_publish(self):
        out = []
        for fn, ln, t, ok, val in self.json_ingest():
            if t != "avro-users":
                continue
            key = None
            if ok:
                rec = self.strict_record(next(r["line"] for r in self.console
                                              if r["file_name"] == fn and r["line_number"] == ln),
                                         self._console(t))
                key = rec["name"].encode()
            out.append((fn, ln, ok, key, val))
        return out

    def json_movies_to_proto(self):
        out = []
        for r in self.console:
            if r["target_topic"] != "avro-movies":
                continue
            rec = self.strict_record(r["line"], self._console("avro-movies"))
            val = None if rec is None else b"\x00" + be32(4) + b"\x00" + proto_movie(
                rec["movie_id"], rec["title"], rec["release_year"])
            out.append((r["file_name"], r["line_number"], rec is not None, val))
        return out


# streaming jobs end in the same state as their batch counterparts
STREAM_EQUIVALENT = {
    "user_sums_stream": "user_sums", "user_colors_stream": "user_colors",
    "movie_transcode_stream": "movie_transcode", "word_count_stream": "word_count",
    "favorite_count_stream": "favorite_count", "json_ingest_stream": "json_ingest",
    "value_frequency_stream": "value_frequency", "count_by_stream": "count_by",
    "user_color_count_stream": "user_color_count", "to_table_stream": "to_table",
    "materialize": "user_table", "topic_health_stream": "topic_health_over_time",
}
