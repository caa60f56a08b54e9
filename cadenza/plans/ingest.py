"""Incremental, exactly-once load of JSON log files into a by-line table.

Each run loads the files no committed run has loaded.  A run writes its good
lines, its quarantined lines and the list of its files as its own batch of
three tables, then commits by appending its id to a commit table.  Readers
see only committed batches, so a run stopped at any point leaves nothing
visible; resuming it with the same id overwrites its own batches.  Which
files went into which run does not change the final table.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.operators.lookup import lookup_join
from cadenza.plans.warehouse import BATCH, StopRequested, Warehouse
from cadenza.session import ensure_checkpoint_dir
from cadenza.sources import jsonlog

LINES = "staging_log_lines"
QUARANTINE = "log_quarantine"
LEDGER = "ingest_ledger"
COMMITS = "ingest_commits"

_LOG_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.LOG_SCHEMA.fields)


class LogIngest:
    def __init__(self, wh: Warehouse):
        self.wh = wh
        wh.create_side_table(LINES, f"file_path STRING, line_no INT, {_LOG_DDL}")
        wh.create_side_table(QUARANTINE, "file_path STRING, line_no INT, line STRING, reason STRING")
        wh.create_side_table(LEDGER, "file_path STRING")
        wh.create_table(COMMITS, "run_id STRING", batches=False)

    def _committed(self, name: str) -> DataFrame:
        runs = self.wh.spark.table(self.wh.qualified(COMMITS)).select(F.col("run_id").alias("_run")).distinct()
        rows = self.wh.spark.table(self.wh.qualified(name))
        return lookup_join(rows, runs, [BATCH], ["_run"], how="left_semi").drop(BATCH)

    def loaded_files(self) -> DataFrame:
        return self._committed(LEDGER)

    def lines(self) -> DataFrame:
        """Loaded lines of committed runs: file_path, line_no and the 18 columns."""
        return self._committed(LINES)

    def quarantined(self) -> DataFrame:
        return self._committed(QUARANTINE)

    def run(self, raw_lines: DataFrame, paths: list[str], run_id: str | None = None, stop_before_commit: bool = False) -> str:
        run_id = run_id or uuid.uuid4().hex
        ensure_checkpoint_dir(self.wh.spark)
        done = self.loaded_files().withColumnRenamed("file_path", "done_path")
        # The run's file list, fixed before anything is written: checkpointing
        # cuts its lineage to the ledger that this run then writes to.
        files = raw_lines.select("file_path").distinct()
        new_files = lookup_join(files, done, ["file_path"], ["done_path"], how="left_anti").checkpoint()
        new = lookup_join(raw_lines, new_files.withColumnRenamed("file_path", "new_path"),
                          ["file_path"], ["new_path"], how="left_semi")
        parsed = jsonlog.parse_log_lines(new, paths).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.wh.write_side(LINES, jsonlog.good_rows(parsed), run_id)
            self.wh.write_side(QUARANTINE, jsonlog.bad_rows(parsed), run_id)
        finally:
            parsed.unpersist()
        self.wh.write_side(LEDGER, new_files, run_id)
        if stop_before_commit:
            raise StopRequested(f"run {run_id} stopped before its commit")
        self.wh.spark.sql(f"INSERT INTO {self.wh.qualified(COMMITS)} VALUES ('{run_id}')")
        return run_id
