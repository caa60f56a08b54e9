"""Declared schemas of the seven warehouse tables.

Each table is a ``TableSpec``: its Spark schema, the column it declares as
primary key (recorded, never enforced), the columns that must not be null and
the byte limit of every text column.  The writers in ``cadenza.plans.warehouse``
read these specs to coerce and guard rows before they are appended.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Byte limits of the declared text types: VARCHAR, CHAR(1) and VARCHAR(MAX).
VARCHAR_BYTES = 256
CHAR1_BYTES = 1
VARCHAR_MAX_BYTES = 65535

# Whole-number decimals of the star (DECIMAL / NUMERIC with scale 0).
WHOLE = T.DecimalType(18, 0)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    not_null: tuple[str, ...] = ()
    byte_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.IntegerType()),
]

CATALOG_COLUMNS: list[tuple[str, T.DataType]] = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.FloatType()),
    ("year", T.IntegerType()),
]

STAGING_EVENTS = TableSpec(
    "staging_events",
    _struct(LOG_COLUMNS),
    byte_limits={
        n: (CHAR1_BYTES if n == "gender" else VARCHAR_BYTES)
        for n, t in LOG_COLUMNS
        if isinstance(t, T.StringType)
    },
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    _struct(CATALOG_COLUMNS),
    byte_limits={n: VARCHAR_MAX_BYTES for n, t in CATALOG_COLUMNS if isinstance(t, T.StringType)},
)

SONGPLAYS = TableSpec(
    "songplays",
    _struct(
        [
            ("songplay_id", T.LongType()),
            ("start_time", T.TimestampNTZType()),
            ("user_id", T.IntegerType()),
            ("level", T.StringType()),
            ("song_id", T.StringType()),
            ("artist_id", T.StringType()),
            ("session_id", T.IntegerType()),
            ("location", T.StringType()),
            ("user_agent", T.StringType()),
        ]
    ),
    key="songplay_id",
    not_null=("songplay_id",),
    byte_limits={c: VARCHAR_BYTES for c in ("level", "song_id", "artist_id", "location", "user_agent")},
)

USERS = TableSpec(
    "users",
    _struct(
        [
            ("user_id", T.StringType()),
            ("first_name", T.StringType()),
            ("last_name", T.StringType()),
            ("gender", T.StringType()),
            ("level", T.StringType()),
        ]
    ),
    key="user_id",
    not_null=("user_id", "first_name", "last_name"),
    byte_limits={
        "user_id": VARCHAR_BYTES,
        "first_name": VARCHAR_BYTES,
        "last_name": VARCHAR_BYTES,
        "gender": CHAR1_BYTES,
        "level": VARCHAR_BYTES,
    },
)

SONGS = TableSpec(
    "songs",
    _struct(
        [
            ("song_id", T.StringType()),
            ("title", T.StringType()),
            ("artist_id", T.StringType()),
            ("year", T.IntegerType()),
            ("duration", WHOLE),
        ]
    ),
    key="song_id",
    not_null=("song_id", "title", "artist_id", "year", "duration"),
    byte_limits={c: VARCHAR_BYTES for c in ("song_id", "title", "artist_id")},
)

ARTISTS = TableSpec(
    "artists",
    _struct(
        [
            ("artist_id", T.StringType()),
            ("name", T.StringType()),
            ("location", T.StringType()),
            ("latitude", WHOLE),
            ("longitude", WHOLE),
        ]
    ),
    key="artist_id",
    not_null=("artist_id", "name"),
    byte_limits={c: VARCHAR_BYTES for c in ("artist_id", "name", "location")},
)

TIMES = TableSpec(
    "times",
    _struct(
        [("start_time", T.TimestampNTZType())]
        + [(p, WHOLE) for p in ("hour", "day", "week", "month", "year", "weekday")]
    ),
    key="start_time",
    not_null=("start_time", "hour", "day", "week", "month", "year", "weekday"),
)

# Load order of the reference warehouse: staging first, then the star.
ALL_TABLES: tuple[TableSpec, ...] = (
    STAGING_EVENTS,
    STAGING_SONGS,
    SONGPLAYS,
    USERS,
    SONGS,
    ARTISTS,
    TIMES,
)
STAR_TABLES: tuple[TableSpec, ...] = (SONGPLAYS, USERS, SONGS, ARTISTS, TIMES)
SPECS = {s.name: s for s in ALL_TABLES}

LOG_SCHEMA = STAGING_EVENTS.schema
CATALOG_SCHEMA = STAGING_SONGS.schema
LOG_COLUMN_NAMES = [n for n, _ in LOG_COLUMNS]
CATALOG_COLUMN_NAMES = [n for n, _ in CATALOG_COLUMNS]

RAW_LOG_LINES = _struct([("file_path", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())])
RAW_SONG_FILES = _struct([("file_path", T.StringType()), ("body", T.StringType())])
LOG_JSONPATHS = _struct([("position", T.LongType()), ("path", T.StringType())])
