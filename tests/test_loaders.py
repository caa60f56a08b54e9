"""JSON loads: exact round trip of typed rows, and the rules on bad input."""

import json
import os

import pytest

from cadenza import schemas
from cadenza.sources import files
from cadenza.sources.jsonrecords import key_path

PATHS = [key_path(c) for c in schemas.LOG_COLUMN_NAMES]


def _lines(spark, texts, path="log/2018/11/2018-11-01-events-000.json"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], schemas.RAW_LOG_LINES)


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Deliberately broken log lines, made up for the test.
BAD_LINES = {
    '{"ts": 1}{"ts": 2}': "not exactly one JSON value",
    '{"ts": ': "not exactly one JSON value",
    '[1, 2]': "not a JSON object",
    '{"ts": 1, "ts": 2}': "repeated key",
    '{"userId": "abc"}': "userId: not a number",
    '{"sessionId": 3000000000}': "sessionId: outside 32 bits",
    '{"itemInSession": 1.5}': "itemInSession: not a whole number",
    '{"gender": "FM"}': "gender: over 1 bytes",
    json.dumps({"artist": "é" * 129}): "artist: over 256 bytes",
}


def test_reading_nested_files_under_a_prefix(spark, tmp_path):
    nested = tmp_path / "log" / "2018" / "11"
    nested.mkdir(parents=True)
    (nested / "2018-11-01-events.json").write_text('{"ts": 1}\n{"ts": 2}\n')
    (tmp_path / "log" / "top.json").write_text('{"ts": 3}')
    lines = files.read_lines(spark, str(tmp_path / "log"))
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in lines.collect())
    assert got == [("2018-11-01-events.json", 1, '{"ts": 1}'), ("2018-11-01-events.json", 2, '{"ts": 2}'),
                   ("top.json", 1, '{"ts": 3}')]
