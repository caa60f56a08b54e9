"""Column guards that fail a write job instead of letting bad rows in.

Spark's Parquet tables accept ``NOT NULL`` and ``VARCHAR(n)`` declarations but
do not enforce them.  A guard wraps the written column itself, so a violating
row raises inside the task and the whole write job aborts before its commit:
the target table is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.schemas import TableSpec


def not_null(col: Column, table: str, name: str) -> Column:
    msg = f"{table}.{name}: NULL in a NOT NULL column"
    return F.when(col.isNull(), F.raise_error(F.lit(msg))).otherwise(col)


def max_bytes(col: Column, limit: int, table: str, name: str) -> Column:
    """Fail when the UTF-8 encoding of a text value exceeds ``limit`` bytes."""
    msg = F.concat(
        F.lit(f"{table}.{name}: value over {limit} bytes: "),
        F.substring(col, 1, 64),
    )
    return F.when(F.octet_length(col) > F.lit(limit), F.raise_error(msg)).otherwise(col)


def conform(df: DataFrame, spec: TableSpec, checked: bool = True) -> DataFrame:
    """Select ``spec``'s columns by position, cast them and guard them.

    Mirrors ``INSERT INTO t (cols) SELECT ...``: the i-th column of ``df`` fills
    the i-th column of the table, with an assignment cast.  With ``checked``
    the not-null and byte-limit rules are enforced inside the written values.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.name}: {len(df.columns)} columns given, {len(spec.columns)} declared"
        )
    cols = []
    for src, field in zip(df.columns, spec.schema.fields):
        c = F.col(f"`{src}`").cast(field.dataType)
        if checked:
            if field.name in spec.byte_limits:
                c = max_bytes(c, spec.byte_limits[field.name], spec.name, field.name)
            if field.name in spec.not_null:
                c = not_null(c, spec.name, field.name)
        cols.append(c.alias(field.name))
    return df.select(*cols)
