"""Deliveries of raw files into a lasting warehouse: whole loads, a star kept current, and erasure.

Each function is one ``Warehouse.load``: it changes all the tables it should or,
when it fails or is stopped, none of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.lookup import lookup_join
from cadenza.plans import star
from cadenza.plans.warehouse import BATCH, Load, Warehouse, sorted_by_session, star_steps
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources import jsonlog, jsonsongs
from cadenza.sources.jsonrecords import BARRIER

LOG_QUARANTINE, SONG_QUARANTINE, TAKEN_FILES = "log_quarantine", "song_quarantine", "taken_files"
#: Staged log rows with the file that each came from.
ROWS_BY_FILE = "staged_rows_by_file"
#: Ends the name of the batch that holds plays without a catalog song.
UNMATCHED = ".unmatched"
#: A refresh joins its files and songs many times, and what is broadcast passes the driver each time; larger tables are shuffled.
REFRESH_BROADCAST_BYTES = 8 << 20


def create_delivery_tables(wh: Warehouse) -> None:
    """The seven tables, the quarantine and the record of files taken in, where absent."""
    wh.create_tables()
    wh.create_side_table(LOG_QUARANTINE, "file_path STRING, line_no INT, line STRING, reason STRING")
    wh.create_side_table(SONG_QUARANTINE, "file_path STRING, reason STRING")
    wh.create_side_table(TAKEN_FILES, "kind STRING, file_path STRING")


def _event_reason() -> Column:
    """Why the users or times table would reject a log row, or NULL."""
    nameless = F.col("userId").isNotNull() & (F.col("firstName").isNull() | F.col("lastName").isNull())
    return F.when(nameless, "users: account without a name").when((F.col("page") == star.PLAY_PAGE) & F.col("ts").isNull(), "times: play without a time")


def _record_reason(record: Column) -> Column:
    """Why the songs or artists table would reject a catalog record, or NULL."""
    needed = [*schemas.SONGS.not_null, "artist_name"]
    limited = ["song_id", "title", "artist_id", "artist_name", "artist_location"]
    found = [F.when(record[c].isNull(), F.lit(f"{c}: missing")) for c in needed]
    found += [F.when(F.octet_length(record[c]) > schemas.VARCHAR_BYTES, F.lit(f"{c}: over {schemas.VARCHAR_BYTES} bytes")) for c in limited]
    return F.coalesce(*found)


def _judged_lines(lines: DataFrame, paths: list[str]) -> DataFrame:
    """Parsed log lines with the reason for which staging or the star would reject them."""
    events = jsonlog.parse_log_lines(lines, paths)
    # Only parsed rows are judged, which the barrier column makes sure of.
    return events.withColumn("reason", F.when(F.col(BARRIER) >= 0, F.coalesce("reason", _event_reason())))


def _stage_songs(wh: Warehouse, load: Load, files: DataFrame) -> None:
    parsed = jsonsongs.parse_song_files(files)
    reasons = F.filter(F.transform("parsed", lambda p: _record_reason(p["values"])), lambda x: x.isNotNull())
    parsed = parsed.withColumn("reason", F.coalesce("reason", F.try_element_at(reasons, F.lit(1)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append("staging_songs", jsonsongs.good_records(parsed).select(*schemas.CATALOG_COLUMN_NAMES), load.id)
        wh.write_side(SONG_QUARANTINE, jsonsongs.bad_files(parsed), load.id)
    finally:
        parsed.unpersist()


def _stage(wh: Warehouse, load: Load, lines: DataFrame, paths: list[str], files: DataFrame) -> None:
    """Append good log lines and catalog records to staging, and the others to the quarantine with their reason."""
    events = _judged_lines(lines, paths).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wh.append("staging_events", sorted_by_session(jsonlog.good_rows(events).select(*schemas.LOG_COLUMN_NAMES)), load.id)
        wh.write_side(LOG_QUARANTINE, jsonlog.bad_rows(events), load.id)
    finally:
        events.unpersist()
    _stage_songs(wh, load, files)


def load_delivery(wh: Warehouse, lines: DataFrame, paths: list[str], files: DataFrame) -> None:
    """Append raw log lines and catalog files to staging, then the star of all staging to the star tables.

    Lines and files that staging or the star would reject go to the quarantine.
    Each call appends anew; ``Warehouse.reset`` empties the tables.
    """
    create_delivery_tables(wh)
    with wh.load() as load:
        _stage(wh, load, lines, paths, files)
        for step in star_steps(wh, load.id).values():
            step()


def _not_taken(wh: Warehouse, delivered: DataFrame, kind: str) -> DataFrame:
    """Paths of delivered files that no finished load took in, fixed before this one records them."""
    taken = wh.spark.table(wh.qualified(TAKEN_FILES)).where(F.col("kind") == kind).select(F.col("file_path").alias("taken_path"))
    found = delivered.select("file_path").distinct()
    return lookup_join(found, taken, ["file_path"], ["taken_path"], how="left_anti", broadcast_bytes=REFRESH_BROADCAST_BYTES).checkpoint()


def _of(delivered: DataFrame, paths: DataFrame) -> DataFrame:
    new_paths = paths.withColumnRenamed("file_path", "new_path")
    return lookup_join(delivered, new_paths, ["file_path"], ["new_path"], how="left_semi", broadcast_bytes=REFRESH_BROADCAST_BYTES)


def refresh_star(wh: Warehouse, lines: DataFrame, paths: list[str], files: DataFrame) -> None:
    """Take in the files that no earlier refresh finished, and bring the star in line with all of staging.

    Afterwards the star holds the rows that one build over everything taken in
    gives.  Dimensions grow by rows that are new.  New plays meet the whole
    catalog and stored plays the new songs; plays without a song lie in a batch
    of their own, which is written anew, so that none keeps an outdated row.
    Use it alone on a warehouse, not beside ``load_delivery``.
    """
    create_delivery_tables(wh)
    ensure_checkpoint_dir(wh.spark)
    with wh.load() as load:
        new_logs, new_songs = _not_taken(wh, lines, "log"), _not_taken(wh, files, "catalog")
        _stage(wh, load, _of(lines, new_logs), paths, _of(files, new_songs))

        def staged(name: str, new: bool) -> DataFrame:
            rows = wh.spark.table(wh.qualified(name))
            return rows.where((F.col(BATCH) == load.id) == F.lit(new)).drop(BATCH)

        events, songs = (staged("staging_events", new=True), staged("staging_songs", new=True))
        old_events, old_songs = (staged("staging_events", new=False), staged("staging_songs", new=False))
        all_songs = wh.table("staging_songs")

        most = REFRESH_BROADCAST_BYTES
        matched = star.songplay_rows(events, all_songs, "inner", most).unionByName(star.songplay_rows(old_events, songs, "inner", most))
        wh.append_songplays(matched, load.id)
        unmatched = star.songplay_rows(wh.table("staging_events"), all_songs, "left", most).where(F.col("song_id").isNull())
        load.replaced += [("songplays", b) for b in wh.batches("songplays") if b.endswith(UNMATCHED)]
        wh.append_songplays(unmatched, load.id + UNMATCHED)

        def added(build, new: DataFrame, old: DataFrame, columns: list[str]) -> DataFrame:
            """What ``build`` makes of the rows that only ``new`` has."""
            return build(new.select(*columns).subtract(old.select(*columns)))

        song, artist = ["song_id", "title", "artist_id", "year", "duration"], [c for c in schemas.CATALOG_COLUMN_NAMES if c.startswith("artist_")]
        seconds = [star.plays(e).select(star.ms_to_second(F.col("ts")).alias("start_time")) for e in (events, old_events)]
        wh.append("users", added(star.build_users, events, old_events, ["userId", "firstName", "lastName", "gender", "level"]), load.id)
        wh.append("songs", added(star.build_songs, songs, old_songs, song), load.id)
        wh.append("artists", added(star.build_artists, songs, old_songs, artist), load.id)
        wh.append("times", added(star.build_times, *seconds, ["start_time"]), load.id)
        taken = new_logs.select(F.lit("log"), "file_path").unionAll(new_songs.select(F.lit("catalog"), "file_path"))
        wh.write_side(TAKEN_FILES, taken, load.id)


def replace_logs(wh: Warehouse, lines: DataFrame, paths: list[str], files: DataFrame | None = None) -> None:
    """Take in log files, each in place of what was delivered under its path before, and new catalog files.

    Afterwards the seven tables hold what one ``load_delivery`` of the latest
    deliveries gives.  Only the delivered files are parsed.  Loads that hold an
    earlier delivery of them are written anew without it, from a table that knows
    each staged row's file; the plays, users and times are built again from
    staging, the songs and artists only when catalog files arrive.  Use it alone
    on a warehouse.
    """
    create_delivery_tables(wh)
    wh.create_side_table(ROWS_BY_FILE, f"file_path STRING, {schemas.STAGING_EVENTS.ddl()}")
    ensure_checkpoint_dir(wh.spark)
    with wh.load() as load:
        delivered = lines.select("file_path").distinct().checkpoint()
        events = _judged_lines(lines, paths).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _put_in_place(wh, load, LOG_QUARANTINE, jsonlog.bad_rows(events), delivered)
            _put_in_place(wh, load, ROWS_BY_FILE, jsonlog.good_rows(events).select("file_path", *schemas.LOG_COLUMN_NAMES), delivered)
        finally:
            events.unpersist()
        rows = wh.spark.table(wh.qualified(ROWS_BY_FILE)).where(F.col(BATCH) == load.id)
        wh.append("staging_events", sorted_by_session(rows.select(*schemas.LOG_COLUMN_NAMES)), load.id)
        load.replaced += [("staging_events", batch) for name, batch in load.replaced if name == ROWS_BY_FILE]
        if files is not None:
            _stage_songs(wh, load, files)

        gone = [batch for name, batch in load.replaced if name == "staging_events"]
        staged = wh.spark.table(wh.qualified("staging_events")).where(~F.col(BATCH).isin(gone)).drop(BATCH)
        songs = wh.table("staging_songs")
        wh.append_songplays(star.songplay_rows(staged, songs), load.id)
        fact = wh.spark.table(wh.qualified("songplays")).where(F.col(BATCH) == load.id)
        built = {"users": star.build_users(staged), "times": star.build_times(fact)}
        if files is not None:
            built |= {"songs": star.build_songs(songs), "artists": star.build_artists(songs)}
        for name, table in built.items():
            wh.append(name, table, load.id)
        load.replaced += [(name, batch) for name in ("songplays", *built) for batch in wh.batches(name) - {load.id}]


def _put_in_place(wh: Warehouse, load: Load, name: str, rows: DataFrame, delivered: DataFrame) -> None:
    """Write ``rows`` to a table with file paths, and anew what else the batches hold that have rows of ``delivered`` files."""
    table = wh.spark.table(wh.qualified(name))
    held = [r[0] for r in _of(table.select("file_path", BATCH), delivered).select(BATCH).distinct().collect()]
    new_paths = delivered.withColumnRenamed("file_path", "new_path")
    others = lookup_join(table.where(F.col(BATCH).isin(held)), new_paths, ["file_path"], ["new_path"], how="left_anti").drop(BATCH)
    wh.rewrite(name, others.unionAll(rows), load.id)
    load.replaced += [(name, batch) for batch in held]


def rows_by_level(wh: Warehouse) -> DataFrame:
    """How many rows each of the seven tables holds, by subscription level where it has one."""
    parts = []
    for spec in schemas.ALL_TABLES:
        table = wh.table(spec.name)
        level = F.col("level") if "level" in table.columns else F.lit(None).cast("string")
        parts.append(table.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(spec.name).alias("table_name"), "level", "row_count"))
    return reduce(DataFrame.unionAll, parts)


#: By table, how to read a row's account and the columns that tell who it is; None where the whole row goes.
PERSONAL = {
    "staging_events": ("userId", ["userId", "firstName", "lastName", "gender", "location", "registration", "userAgent"]),
    ROWS_BY_FILE: ("userId", ["userId", "firstName", "lastName", "gender", "location", "registration", "userAgent"]),
    "songplays": ("user_id", ["user_id", "location", "user_agent"]),
    "users": ("user_id", None),
    LOG_QUARANTINE: (r"""regexp_extract(line, r'"userId"\s*:\s*"?([0-9]+)', 1)""", ["line"]),
}


def erase_accounts(wh: Warehouse, accounts: DataFrame | None = None) -> DataFrame:
    """Erase accounts from staging, fact and users; returns table_name, row_count and erased_rows.

    ``accounts`` has one column of ids; by default it is every account that
    confirmed its cancellation.  Its rows in staging and fact stay with the
    personal columns blank; its users rows go.  Only batches that hold such rows
    are written anew, and the old ones' files are removed once all are.  A raw
    line of such an account in the quarantine is blanked whole.
    """
    if accounts is None:
        accounts = wh.table("staging_events").where(F.col("page") == "Cancellation Confirmation").select("userId")
    ensure_checkpoint_dir(wh.spark)
    ids = accounts.toDF("account").where("account IS NOT NULL").select(F.col("account").cast("int")).distinct().checkpoint()
    erased = []
    with wh.load() as load:
        for name, (account, personal) in PERSONAL.items():
            if not wh.spark.catalog.tableExists(wh.qualified(name)):
                continue
            table = wh.spark.table(wh.qualified(name))
            rows = table.withColumn("_account", F.expr(f"try_cast({account} AS INT)"))
            held = lookup_join(rows.select("_account", BATCH), ids, ["_account"], ["account"], how="left_semi").groupBy(BATCH).count().collect()
            erased.append((name, sum(r["count"] for r in held)))
            batches = [r[BATCH] for r in held]
            if not batches:
                continue
            touched = rows.where(F.col(BATCH).isin(batches))
            if personal:
                marked = lookup_join(touched, ids, ["_account"], ["account"], how="left")
                kept = marked.withColumns({c: F.when(F.col("account").isNull(), F.col(c)) for c in personal})
            else:
                kept = lookup_join(touched, ids, ["_account"], ["account"], how="left_anti")
            # Plays without a song stay in a batch of their own.
            for end in ("", UNMATCHED) if name == "songplays" else ("",):
                part = kept.where(F.col(BATCH).endswith(UNMATCHED) == F.lit(bool(end))).select(*table.drop(BATCH).columns)
                wh.rewrite(name, sorted_by_session(part) if name == "staging_events" else part, load.id + end)
                if name == "songplays":
                    wh.mark_songplay_keys(load.id + end, 0)
            load.replaced += [(name, b) for b in batches]
    counts = wh.spark.createDataFrame(erased, "table_name string, erased_rows long")
    return wh.row_counts(["staging_events", "songplays", "users"]).join(F.broadcast(counts), "table_name").select("table_name", "row_count", "erased_rows")
