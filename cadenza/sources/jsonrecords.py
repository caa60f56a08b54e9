"""Typed loading of JSON records: the rules shared by the log and catalog loads.

A record is valid when its text is exactly one JSON object without a repeated
key.  Each target column reads one key (by JSONPath) and converts it:

* absent key or JSON ``null`` gives NULL;
* text columns keep the exact text (a non-string value keeps its JSON text)
  and must fit their byte limit in UTF-8;
* numeric columns take numbers or strings holding them; ``""`` gives NULL;
  integer columns need a whole value inside 32 bits (64 for BIGINT).

Everything is expressed with built-in JSON functions, so parsing stays in
the JVM.  A record is parsed once with ``from_json`` into a struct of
strings: a JSON string gives its content and any other value its JSON text,
which is the raw value the rules need.  Spark's JSON parsers silently keep
only the first of two objects on one line; wrapping the text in ``[...]`` and
requiring an array length of 1 catches that, and truncated or trailing text,
without a UDF.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_RANGE = (-(2**31), 2**31 - 1)

# A nondeterministic column kept in the parse output.  The optimizer may not
# push a filter through a projection holding one, so a filter on ``reason``
# runs on the parsed columns instead of re-parsing inlined copies of the
# record for every reference.  Filters over parsed rows go through ``where``.
BARRIER = "_parsed_in_partition"
LONG_RANGE = (-(2**63), 2**63 - 1)


@dataclass(frozen=True)
class FieldRule:
    """One target column: its name, Spark type, JSONPath and byte limit."""

    name: str
    dtype: T.DataType
    path: str
    limit: int | None = None


def path_key(path: str) -> str:
    """The top-level key a JSONPath names: ``$['k']``, ``$["k"]`` or ``$.k``."""
    m = re.fullmatch(r"\$\[\s*'((?:[^'\\]|\\.)*)'\s*\]|\$\[\s*\"((?:[^\"\\]|\\.)*)\"\s*\]|\$\.([A-Za-z_][\w]*)", path.strip())
    if not m:
        raise ValueError(f"only top-level JSONPaths are supported, got {path!r}")
    key = next(g for g in m.groups() if g is not None)
    return re.sub(r"\\(.)", r"\1", key)


def key_path(key: str) -> str:
    """The JSONPath of a top-level key, e.g. ``$['userId']``."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def rules_for(schema: T.StructType, paths: list[str], limits: dict[str, int]) -> list[FieldRule]:
    """Pair the n-th path with the n-th column of ``schema``."""
    if len(paths) != len(schema.fields):
        raise ValueError(f"{len(paths)} JSONPaths for {len(schema.fields)} columns")
    return [FieldRule(f.name, f.dataType, p, limits.get(f.name)) for f, p in zip(schema.fields, paths)]


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")


#: A number as JSON writes it; white space around it, as in a quoted value, is ignored.
JSON_NUMBER = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
#: One whose digits after the point, if any, are all zero.
WHOLE_DIGITS = r"-?[0-9]+(\.0*)?"


def structure_error(text: Column) -> Column:
    """Why ``text`` is not exactly one JSON object without repeated keys, or NULL.

    For use on small inputs or inside lambdas; ``parse_records`` computes the
    same rule once per record with staged columns.
    """
    return _structure_reason(_value_count(text), F.json_object_keys(text), _is_json(text))


def _value_count(text: Column) -> Column:
    """How many JSON values ``text`` holds; NULL if it also closes the brackets put around it."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.when(followed == alone + 1, alone)


def _is_json(text: Column) -> Column:
    """Whether ``text`` is JSON by the letter: no single quotes, no raw control characters."""
    return F.try_parse_json(text).isNotNull()


def _structure_reason(count: Column, keys: Column, valid: Column) -> Column:
    return (
        F.when(count.isNull() | (count != 1), F.lit("not exactly one JSON value"))
        .when(keys.isNull(), F.lit("not a JSON object"))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("repeated key"))
        .when(~valid, F.lit("not exactly one JSON value"))
    )


def _number(text: Column) -> Column:
    """``text`` without white space around it if it is a JSON number, else NULL."""
    return F.when(F.trim(text).rlike(f"^{JSON_NUMBER}$"), F.trim(text))


def _whole_number(text: Column, lo: int, hi: int, name: str, bits: int) -> tuple[Column, Column]:
    number = _number(text)
    d = number.try_cast(T.DecimalType(38, 9))
    # The decimal rounds digits beyond the ninth, so wholeness is read from the text or, with an exponent, from the double too.
    double = number.try_cast("double")
    whole = F.when(number.rlike("[eE]"), (d == F.floor(d)) & (double == F.floor(double))).otherwise(number.rlike(f"^{WHOLE_DIGITS}$"))
    value = F.when(whole & (d >= F.lit(lo)) & (d <= F.lit(hi)), d.cast(T.LongType()))
    error = (
        F.when(d.isNull(), F.lit(f"{name}: not a number"))
        .when(~whole, F.lit(f"{name}: not a whole number"))
        .when((d < F.lit(lo)) | (d > F.lit(hi)), F.lit(f"{name}: outside {bits} bits"))
    )
    return value, error


def _convert(text: Column, rule: FieldRule) -> tuple[Column, Column]:
    """(value, error) of one field from its string form; ``error`` NULL if it converts.

    ``text`` is NULL for an absent key or JSON null, the content of a JSON
    string, or the JSON text of any other value.
    """
    t = rule.dtype
    if isinstance(t, T.StringType):
        error = F.lit(None).cast("string")
        if rule.limit is not None:
            error = F.when(F.octet_length(text) > F.lit(rule.limit), F.lit(f"{rule.name}: over {rule.limit} bytes"))
        return text, error
    # Only a JSON string can be empty; "" reads as NULL.
    usable = text.isNotNull() & (text != F.lit(""))
    if isinstance(t, (T.IntegerType, T.LongType)):
        lo, hi = INT_RANGE if isinstance(t, T.IntegerType) else LONG_RANGE
        bits = 32 if isinstance(t, T.IntegerType) else 64
        v, e = _whole_number(text, lo, hi, rule.name, bits)
        return F.when(usable, v).cast(t), F.when(usable, e)
    if isinstance(t, (T.DoubleType, T.FloatType)):
        v = _number(text).try_cast(t)
        return F.when(usable, v), F.when(usable & v.isNull(), F.lit(f"{rule.name}: not a number"))
    raise TypeError(f"unsupported column type {t}")


def parse_records(df: DataFrame, text: str, rules: list[FieldRule], keep: list[str]) -> DataFrame:
    """Parse the JSON record in column ``text`` of every row of ``df``.

    Returns ``keep`` columns, one column per rule, ``structure_reason`` (NULL
    for exactly one object without repeated keys), ``reason`` (NULL for a good
    record) and ``failures``: the fields whose present value does not convert,
    with their raw text.  The record is parsed once; each stage is its own
    projection over the previous one's columns.
    """
    t = F.col(text)
    schema = T.StructType([T.StructField(path_key(r.path), T.StringType()) for r in rules])
    staged = df.select(
        *keep,
        t.alias("_text"),
        _value_count(t).alias("_count"),
        F.json_object_keys(t).alias("_keys"),
        _is_json(t).alias("_valid"),
    )
    staged = staged.select(
        *keep, "_text", _structure_reason(F.col("_count"), F.col("_keys"), F.col("_valid")).alias("_structural")
    )
    staged = staged.select(
        *keep,
        "_structural",
        F.when(F.col("_structural").isNull(), F.from_json("_text", schema, {"mode": "PERMISSIVE"})).alias("_j"),
    )
    raw = [F.col("_j").getField(path_key(r.path)) for r in rules]
    staged = staged.select(*keep, "_structural", *[c.alias(f"_tx{i}") for i, c in enumerate(raw)])
    values, errors = [], []
    for i, r in enumerate(rules):
        v, e = _convert(F.col(f"_tx{i}"), r)
        values.append(v.alias(r.name))
        errors.append(e.alias(f"_err{i}"))
    n = len(rules)
    staged = staged.select(*keep, "_structural", *values, *errors, *[f"_tx{i}" for i in range(n)])
    errs = F.filter(F.array(*[F.col(f"_err{i}") for i in range(n)]), lambda x: x.isNotNull())
    fails = [
        F.when(
            F.col(f"_err{i}").isNotNull(),
            F.struct(
                F.lit(r.name).alias("column_name"), F.col(f"_tx{i}").alias("raw_value"), F.col(f"_err{i}").alias("error")
            ),
        )
        for i, r in enumerate(rules)
    ]
    return staged.select(
        *keep,
        *[r.name for r in rules],
        F.spark_partition_id().alias(BARRIER),
        F.col("_structural").alias("structure_reason"),
        F.coalesce(F.col("_structural"), F.when(F.size(errs) > 0, F.array_join(errs, "; "))).alias("reason"),
        F.filter(F.array(*fails), lambda x: x.isNotNull()).alias("failures"),
    )


def json_objects(df: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """Rows whose ``text`` is exactly one JSON object without repeated keys,
    with the parsed document in ``_doc`` (VARIANT), parsed once per row."""
    t = F.col(text)
    staged = df.where(~is_blank(t)).select(
        *keep,
        t.alias("_text"),
        _value_count(t).alias("_count"),
        F.json_object_keys(t).alias("_keys"),
        _is_json(t).alias("_valid"),
    )
    staged = staged.where(_structure_reason(F.col("_count"), F.col("_keys"), F.col("_valid")).isNull())
    return staged.select(*keep, F.try_parse_json("_text").alias("_doc"))


def where_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter parse output without letting the filter sink below the parse."""
    return parsed.where(condition & (F.col(BARRIER) >= F.lit(0))).drop(BARRIER)


def rules_sql(columns: list[tuple[str, T.DataType]], limits: dict[str, int]) -> tuple[str, str, list[tuple[str, str]]]:
    """The same rules as DuckDB expressions over a validated object column ``o``
    (NULL unless the text is one JSON object) and ``j`` (NULL unless valid JSON).

    Returns the typed-column list, the reason expression and per-column errors;
    used as reference SQL in tests of the loaders.
    """
    values, errors = [], []
    for name, dtype in columns:
        txt = f"json_extract_string(o, '$.\"{name}\"')"
        num = f"CASE WHEN regexp_full_match(trim({txt}), '{JSON_NUMBER}') THEN trim({txt}) END"
        kind = dtype.simpleString()
        if kind == "string":
            limit = limits[name]
            values.append(f"{txt} AS \"{name}\"")
            errors.append(f"CASE WHEN strlen({txt}) > {limit} THEN '{name}: over {limit} bytes' END")
            continue
        usable = f"({txt} IS NOT NULL AND {txt} <> '')"
        if kind in ("double", "float"):
            v = f"TRY_CAST({num} AS {'DOUBLE' if kind == 'double' else 'FLOAT'})"
            values.append(f"CASE WHEN {usable} THEN {v} END AS \"{name}\"")
            errors.append(f"CASE WHEN {usable} AND {v} IS NULL THEN '{name}: not a number' END")
            continue
        lo, hi, bits = (INT_RANGE[0], INT_RANGE[1], 32) if kind == "int" else (LONG_RANGE[0], LONG_RANGE[1], 64)
        sql_type = "INTEGER" if bits == 32 else "BIGINT"
        d = f"TRY_CAST({num} AS DECIMAL(38,9))"
        values.append(
            f"CASE WHEN {usable} AND {d} = floor({d}) AND {d} BETWEEN {lo} AND {hi} THEN CAST({d} AS {sql_type}) END AS \"{name}\""
        )
        errors.append(
            f"CASE WHEN NOT {usable} THEN NULL WHEN {d} IS NULL THEN '{name}: not a number' "
            f"WHEN {d} <> floor({d}) THEN '{name}: not a whole number' "
            f"WHEN {d} < {lo} OR {d} > {hi} THEN '{name}: outside {bits} bits' END"
        )
    structural = (
        "CASE WHEN j IS NULL THEN 'not exactly one JSON value' "
        "WHEN o IS NULL THEN 'not a JSON object' "
        "WHEN len(json_keys(o)) <> len(list_distinct(json_keys(o))) THEN 'repeated key' END"
    )
    field_errors = "list_filter([" + ", ".join(errors) + "], lambda x: x IS NOT NULL)"
    reason = f"COALESCE({structural}, CASE WHEN len({field_errors}) > 0 THEN array_to_string({field_errors}, '; ') END)"
    return ", ".join(values), reason, [(n, e) for (n, _), e in zip(columns, errors)]
