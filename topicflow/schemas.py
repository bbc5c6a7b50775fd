"""Record schemas of the keyed topics, fixed at build time.

These are the reader schemas: decoding resolves each frame's writer schema
from the registry and projects it onto these fields by name.
"""
from __future__ import annotations

from pyspark.sql import types as T

# Topic names and their registry subjects (subject = "<topic>-value",
# except the Protobuf movie input topic, which shares the proto movie subject).
USERS_TOPIC = "avro-users"
COLORS_TOPIC = "avro-colors"
SUMS_TOPIC = "avro-sum"
MOVIES_TOPIC = "avro-movies"
PROTO_MOVIES_TOPIC = "proto-movies"
PROTO_MOVIES_IN_TOPIC = "proto-movies-in"
UPDATES_TOPIC = "favorite-updates"
TEXT_TOPIC = "text-lines"
TEXT_COPY_TOPIC = "text-lines-copy"

USER_SUBJECT = "avro-users-value"
COLOR_SUBJECT = "avro-colors-value"
MOVIE_SUBJECT = "avro-movies-value"
PROTO_MOVIE_SUBJECT = "proto-movies-value"

# Reader schemas as (field, type) in schema order.
USER_FIELDS = [("name", "string"), ("favorite_number", "int"), ("favorite_color", "string")]
COLOR_FIELDS = [("id", "int"), ("name", "string")]
MOVIE_FIELDS = [("movie_id", "long"), ("title", "string"), ("release_year", "int")]
# Protobuf Movie: field number -> (field, type)
PROTO_MOVIE_FIELDS = {1: ("movie_id", "long"), 2: ("title", "string"), 3: ("release_year", "int")}

_SPARK = {"string": T.StringType(), "int": T.IntegerType(), "long": T.LongType()}


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK[t], False) for n, t in fields])


USER = struct_of(USER_FIELDS)
COLOR = struct_of(COLOR_FIELDS)
MOVIE = struct_of(MOVIE_FIELDS)
