"""The warehouse: seven catalog tables and the runs that load them.

Tables are Parquet tables in one Spark database, each in a folder of its own
below the warehouse's location, so a later process finds them again whether or
not its catalog remembers them.  Each carries a hidden partition column, ``load_batch``, naming the run that wrote its rows.
A step writes with ``INSERT OVERWRITE ... PARTITION (load_batch = <run>)``:
for a new run that is an append, and a step repeated after a stop replaces
its own earlier output instead of doubling it.  A failing write job commits
nothing, so a step is all or nothing.  A run log table records finished
steps, so a resumed run starts at the first unfinished one.

A run loads both staging tables, then builds
songplays, users, songs, artists and times in that order, each step reading
the *whole* staging tables (so a rerun without reset appends again).

``Warehouse.load`` makes several writes one: if any fails, or the process ends
between them, none stays.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.functions import guards
from cadenza.operators.blocks import range_sorted
from cadenza.operators.keys import with_surrogate_key
from cadenza.plans import star

BATCH = "load_batch"
RUN_LOG = "load_log"
KEY_MARKS = "songplay_key_marks"
#: Which batch of a replaced side table is current.
VERSIONS = "table_versions"
#: Loads that began and that were done, and the batches that each one put others in place of.
LOADS = "loads"

# Step order of a full run: staging first, then the star, times last.
STEPS = ("staging_events", "staging_songs", "songplays", "users", "songs", "artists", "times")


class StopRequested(RuntimeError):
    """Raised by a stop hook to interrupt a run, as an operator or crash would."""


@dataclass
class Load:
    """One load: its id begins the names of all its batches; ``replaced`` lists (table, batch) that go when it is done."""

    id: str
    replaced: list[tuple[str, str]] = field(default_factory=list)


class Warehouse:
    """Seven tables of the star schema and its staging area in one database."""

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.db = database or f"cadenza_{uuid.uuid4().hex[:10]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.db}` LOCATION '{self.location}'")

    def qualified(self, name: str) -> str:
        return f"`{self.db}`.`{name}`"

    # -- schema management -------------------------------------------------
    def create_table(self, name: str, ddl: str, batches: bool = True) -> None:
        """Create a table if absent, with what its folder already holds."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        known = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder)
        columns, split = (f"{ddl}, `{BATCH}` STRING", f"PARTITIONED BY (`{BATCH}`)") if batches else (ddl, "")
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({columns}) USING parquet OPTIONS (compression 'zstd') {split} LOCATION '{self.location}/{name}'")
        if batches and known:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def create_tables(self) -> None:
        for spec in schemas.ALL_TABLES:
            self.create_table(spec.name, spec.ddl())
        self.create_table(RUN_LOG, "run_id STRING, step STRING, finished_at TIMESTAMP", batches=False)
        self.create_table(LOADS, "load_id STRING, done BOOLEAN, replaced ARRAY<STRING>", batches=False)
        self.create_side_table(KEY_MARKS, "next_key BIGINT")

    def drop_tables(self) -> None:
        """Empty and drop the seven tables and the records of their runs."""
        existing = {r.tableName for r in self.spark.sql(f"SHOW TABLES IN `{self.db}`").collect()}
        for name in [*(s.name for s in schemas.ALL_TABLES), KEY_MARKS, RUN_LOG, LOADS, VERSIONS]:
            if name in existing:
                target, view = self.qualified(name), f"_cadenza_none_{uuid.uuid4().hex[:10]}"
                self.spark.createDataFrame([], self.spark.table(target).schema).createOrReplaceTempView(view)
                self.spark.sql(f"INSERT OVERWRITE TABLE {target} SELECT * FROM `{view}`")
                self.spark.catalog.dropTempView(view)
                self.spark.sql(f"DROP TABLE {target}")

    def reset(self) -> None:
        """Drop all seven tables, then create them empty."""
        self.drop_tables()
        self.create_tables()

    # -- several writes as one ----------------------------------------------
    def batches(self, name: str) -> set[str]:
        return {row[0].split("=", 1)[1] for row in self.spark.sql(f"SHOW PARTITIONS {self.qualified(name)}").collect()}

    def drop_batch(self, name: str, batch: str) -> None:
        """Remove a batch's rows and files."""
        rows = self.spark.createDataFrame([], self.spark.table(self.qualified(name)).drop(BATCH).schema)
        self._overwrite_batch(name, rows, batch)
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION (`{BATCH}` = '{batch}')")

    def tidy(self) -> None:
        """Remove what unfinished loads wrote and what finished ones replaced."""
        loads = self.spark.table(self.qualified(LOADS)).collect()
        unfinished = {r.load_id for r in loads} - {r.load_id for r in loads if r.done}
        replaced = {tuple(old.split("/", 1)) for r in loads if r.done for old in r.replaced}
        if not unfinished and not replaced:
            return
        for row in self.spark.sql(f"SHOW TABLES IN `{self.db}`").collect():
            name = row.tableName
            if not row.isTemporary and BATCH in self.spark.table(self.qualified(name)).columns:
                for batch in self.batches(name):
                    if batch.split(".")[0] in unfinished or (name, batch) in replaced:
                        self.drop_batch(name, batch)

    @contextmanager
    def load(self) -> Iterator[Load]:
        """A load whose batches all stay or, if its block raises or never ends, all go.

        Loads of one warehouse run one after the other.  What a stopped process
        left is removed when the next load begins.
        """
        self.tidy()
        load = Load(f"load{uuid.uuid4().hex[:12]}")
        target = self.qualified(LOADS)
        self.spark.sql(f"INSERT INTO {target} VALUES ('{load.id}', false, array())")
        try:
            yield load
            old = ", ".join(f"'{name}/{batch}'" for name, batch in load.replaced)
            self.spark.sql(f"INSERT INTO {target} VALUES ('{load.id}', true, array({old}))")
        finally:
            self.tidy()

    # -- reads and writes --------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name)).drop(BATCH)

    def append(self, name: str, df: DataFrame, batch: str, checked: bool = True) -> None:
        """Write ``df`` as batch ``batch`` of table ``name``, by column position."""
        spec = schemas.SPECS[name]
        rows = guards.conform(df, spec, checked=checked)
        self._overwrite_batch(name, rows, batch)

    def rewrite(self, name: str, rows: DataFrame, batch: str) -> None:
        """Write rows made of the table's own as a batch that is new."""
        self._overwrite_batch(name, rows, batch, "INTO")

    def _overwrite_batch(self, name: str, rows: DataFrame, batch: str, how: str = "OVERWRITE") -> None:
        # The statement runs in the rows' own session: inside foreachBatch that
        # is a clone of this warehouse's session, holding the temporary view.
        session = rows.sparkSession
        view = f"_cadenza_rows_{uuid.uuid4().hex[:10]}"
        rows.createOrReplaceTempView(view)
        try:
            session.sql(
                f"INSERT {how} TABLE {self.qualified(name)} PARTITION (`{BATCH}` = '{batch}') "
                f"SELECT * FROM `{view}`"
            )
        finally:
            session.catalog.dropTempView(view)

    def create_side_table(self, name: str, ddl: str) -> None:
        """A table outside the seven (quarantine, ledgers), partitioned by batch."""
        self.create_table(name, ddl)
        self.create_table(VERSIONS, "name STRING, version STRING, nth BIGINT", batches=False)

    def write_side(self, name: str, df: DataFrame, batch: str) -> None:
        """Replace batch ``batch`` of a side table with ``df`` (by column position)."""
        self._overwrite_batch(name, df, batch)

    def replace_side(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the whole content of a side table; if the write fails, the old content stays.

        The rows become a new batch first.  One committed row then names it the
        current one, and only after that the older batches go.
        """
        version = f"v{uuid.uuid4().hex[:12]}"
        self._overwrite_batch(name, df, version)
        session = df.sparkSession
        session.sql(
            f"INSERT INTO {self.qualified(VERSIONS)} "
            f"SELECT '{name}', '{version}', COALESCE(MAX(nth), 0) + 1 FROM {self.qualified(VERSIONS)} WHERE name = '{name}'"
        )
        for old in self.batches(name) - {version}:
            self.drop_batch(name, old)

    def side(self, name: str) -> DataFrame:
        """The current content of a table that ``replace_side`` writes; empty before the first write."""
        log = self.spark.table(self.qualified(VERSIONS)).where(F.col("name") == F.lit(name))
        version = log.agg(F.max_by("version", "nth")).first()[0]
        return self.spark.table(self.qualified(name)).where(F.col(BATCH) == F.lit(version or "")).drop(BATCH)

    def next_songplay_key(self, batch: str) -> int:
        """One above every key of the other stored fact batches.

        Read from a small table holding one mark per batch, so no load scans the
        key column of the whole fact.  A load that stopped between its rows and
        its mark leaves a batch without one; only such batches are scanned.
        """
        marks = self.spark.table(self.qualified(KEY_MARKS)).where(F.col(BATCH) != F.lit(batch))
        top = int(marks.agg(F.max("next_key")).first()[0] or 0)
        unmarked = sorted(self.batches("songplays") - self.batches(KEY_MARKS) - {batch})
        if unmarked:
            fact = self.spark.table(self.qualified("songplays")).where(F.col(BATCH).isin(unmarked))
            highest = fact.agg(F.max("songplay_id")).first()[0]
            top = max(top, 0 if highest is None else int(highest) + 1)
        return top

    def mark_songplay_keys(self, batch: str, first: int) -> None:
        """Record the key above batch ``batch``'s largest (read from that partition only)."""
        written = self.spark.table(self.qualified("songplays")).where(F.col(BATCH) == F.lit(batch))
        top = written.agg(F.max("songplay_id")).first()[0]
        mark = self.spark.createDataFrame([(first if top is None else int(top) + 1,)], "next_key BIGINT")
        self.write_side(KEY_MARKS, mark, batch)

    def append_songplays(self, fact_rows: DataFrame, batch: str, checked: bool = True) -> None:
        """Append fact rows as batch ``batch`` with keys above all other batches."""
        first = self.next_songplay_key(batch)
        self.append("songplays", with_surrogate_key(fact_rows, "songplay_id", first), batch, checked)
        self.mark_songplay_keys(batch, first)

    def record_step(self, run_id: str, step: str) -> None:
        self.spark.sql(
            f"INSERT INTO {self.qualified(RUN_LOG)} VALUES ('{run_id}', '{step}', current_timestamp())"
        )

    def finished_steps(self, run_id: str) -> set[str]:
        rows = (
            self.spark.table(self.qualified(RUN_LOG)).where(F.col("run_id") == F.lit(run_id)).select("step").collect()
        )
        return {r.step for r in rows}

    def row_counts(self, names=None) -> DataFrame:
        """One row per table: ``table_name`` and ``row_count``."""
        names = list(names or [s.name for s in schemas.ALL_TABLES])
        parts = [
            self.table(n).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def sorted_by_session(events: DataFrame) -> DataFrame:
    """The log range-partitioned and sorted by ``sessionId`` (NULLs first).

    Stored this way, Parquet min/max statistics let session lookups skip files.
    """
    return range_sorted(events, "sessionId")


def _staging_steps(wh: Warehouse, events: DataFrame, catalog: DataFrame, run_id: str) -> dict[str, Callable[[], None]]:
    return {
        "staging_events": lambda: wh.append("staging_events", sorted_by_session(events.select(*schemas.LOG_COLUMN_NAMES)), run_id),
        "staging_songs": lambda: wh.append("staging_songs", catalog.select(*schemas.CATALOG_COLUMN_NAMES), run_id),
    }


def star_steps(wh: Warehouse, run_id: str) -> dict[str, Callable[[], None]]:
    def songplays() -> None:
        wh.append_songplays(star.songplay_rows(wh.table("staging_events"), wh.table("staging_songs")), run_id)

    return {
        "songplays": songplays,
        "users": lambda: wh.append("users", star.build_users(wh.table("staging_events")), run_id),
        "songs": lambda: wh.append("songs", star.build_songs(wh.table("staging_songs")), run_id),
        "artists": lambda: wh.append("artists", star.build_artists(wh.table("staging_songs")), run_id),
        "times": lambda: wh.append("times", star.build_times(wh.table("songplays")), run_id),
    }


def run_steps(
    wh: Warehouse,
    steps: dict[str, Callable[[], None]],
    run_id: str,
    stop_before: Callable[[str], None] | None = None,
    stop_after: Callable[[str], None] | None = None,
) -> None:
    """Run the steps not yet finished for ``run_id``, recording each one.

    ``stop_before`` and ``stop_after`` are called with each step name before
    the step runs and after its write commits (before it is recorded); either
    may raise to interrupt the run, as a crash would.
    """
    done = wh.finished_steps(run_id)
    for name, step in steps.items():
        if name in done:
            continue
        if stop_before is not None:
            stop_before(name)
        step()
        if stop_after is not None:
            stop_after(name)
        wh.record_step(run_id, name)


def load_staging(wh: Warehouse, events: DataFrame, catalog: DataFrame, run_id: str | None = None) -> str:
    run_id = run_id or uuid.uuid4().hex
    run_steps(wh, _staging_steps(wh, events, catalog, run_id), run_id)
    return run_id


def build_star_tables(wh: Warehouse, run_id: str | None = None) -> str:
    run_id = run_id or uuid.uuid4().hex
    run_steps(wh, star_steps(wh, run_id), run_id)
    return run_id


def full_load(
    wh: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    run_id: str | None = None,
    stop_before: Callable[[str], None] | None = None,
    stop_after: Callable[[str], None] | None = None,
) -> str:
    """Load both staging tables, then build the five star tables (no reset).

    Re-running with the same ``run_id`` resumes: finished steps are skipped and
    an interrupted step is redone, replacing whatever it had written.
    """
    run_id = run_id or uuid.uuid4().hex
    every = {**_staging_steps(wh, events, catalog, run_id), **star_steps(wh, run_id)}
    steps = {name: every[name] for name in STEPS}
    run_steps(wh, steps, run_id, stop_before, stop_after)
    return run_id
