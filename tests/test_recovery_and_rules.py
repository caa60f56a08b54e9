"""Rules at their exact limits, and tables after a write that fails half way."""

import pytest
from pyspark.sql import functions as F

from cadenza import schemas
from cadenza.jobs.common import new_warehouse
from cadenza.plans import estimates
from cadenza.sources import jsonrecords, tables


@pytest.mark.parametrize(
    "line, good",
    # Made-up lines: some close the brackets a parser might put around them, some bend JSON's rules.
    [('{"a": 1}', True), (' {"a": 1} ', True), ('{"a": 1}]', False), ('{"a": 1}],[{"a": 2}', False), ("{'a': 1}", False),
     ('{"a": "x\ty"}', False), ('{"a": 1}{"a": 2}', False), ("[1]", False), ('{"a": 1, "a": 2}', False)],
)
def test_only_one_json_object_loads(spark, line, good):
    reason = spark.createDataFrame([(line,)], "t string").select(jsonrecords.structure_error(F.col("t"))).first()[0]
    assert (reason is None) == good


def test_only_json_numbers_convert(spark):
    # Made-up values, as strings and as numbers.
    values = ['"12d"', '"NaN"', '"Infinity"', '"5.00000000001"', '"5.0"', "7", '"1e3"', '"x"', '""', "1e-10", "15e-1", "1.5e1"]
    rows = spark.createDataFrame([(i, f'{{"n": {v}, "d": {v}}}') for i, v in enumerate(values)], "i int, t string")
    schema = spark.createDataFrame([], "n int, d double").schema
    rules = jsonrecords.rules_for(schema, [jsonrecords.key_path("n"), jsonrecords.key_path("d")], {})
    got = {r.i: (r.n, r.d) for r in jsonrecords.parse_records(rows, "t", rules, ["i"]).collect()}
    assert got == {
        0: (None, None), 1: (None, None), 2: (None, None), 3: (None, 5.00000000001), 4: (5, 5.0), 5: (7, 7.0),
        6: (1000, 1000.0), 7: (None, None), 8: (None, None), 9: (None, 1e-10), 10: (None, 1.5), 11: (15, 15.0),
    }


def test_failed_replacement_leaves_the_table(spark):
    wh = new_warehouse(spark, "replace-test")
    wh.create_side_table("kept", "x BIGINT")
    assert wh.side("kept").count() == 0
    wh.replace_side("kept", spark.range(5))
    with pytest.raises(Exception, match="stops here"):
        wh.replace_side("kept", spark.range(3).select(F.raise_error(F.lit("stops here")).cast("long")))
    assert wh.side("kept").count() == 5
    wh.replace_side("kept", spark.range(2))
    assert sorted(r.x for r in wh.side("kept").collect()) == [0, 1]


def test_fact_keys_stay_unique_after_an_interrupted_load(spark):
    wh = new_warehouse(spark, "keys-test")
    spec = [f for f in schemas.SONGPLAYS.schema.fields if f.name != "songplay_id"]
    plays = spark.range(20).select(
        *[(F.lit("x") if f.dataType.simpleString() == "string" else F.lit(1) if "timestamp" not in f.dataType.simpleString()
           else F.lit("2018-11-01").cast("timestamp_ntz")).cast(f.dataType).alias(f.name) for f in spec]
    )
    mark, wh.mark_songplay_keys = wh.mark_songplay_keys, lambda *a: None
    wh.append_songplays(plays, "first")  # stops before its mark
    wh.mark_songplay_keys = mark
    wh.append_songplays(plays, "second")
    fact = wh.table("songplays")
    assert fact.count() == 40 and fact.select("songplay_id").distinct().count() == 40


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    key = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(key), []
    for split in ("64k", "64m"):
        spark.conf.set(key, split)
        samples.append(sorted(map(str, estimates.sampled_plays(tables.event_log(spark, sf001)).collect())))
    spark.conf.set(key, before)
    assert samples[0] == samples[1] and samples[0]
