"""Personal data in texts, found with built-in functions only.

For every kind of data a pattern proposes spans, a check confirms them (Luhn for
payment cards, mod-97 for bank accounts, ranges for the parts of addresses), and
words near a span raise its score.  E-mail addresses, IP addresses, cards and
international phone numbers count without such words; a social security number
looks like many other numbers and needs one.

Patterns are written so that no text makes them slow or deep: repetitions don't
give back what they took, and a long run of letters or digits is tried only from
its beginning, which the look behind the first character makes sure of.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters on each side of a span in which context words count.
NEAR = 48
#: What a context word adds to a score, and the least score of a span in the result.
CONTEXT_GAIN, LEAST_SCORE = 0.3, 0.5
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _parts_fit_a_byte(value: Column) -> Column:
    return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _mod_97(value: Column) -> Column:
    """With the first four characters at the end and letters read as 10 to 35, the number is 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, place: Column) -> Column:
        worth = F.instr(F.lit(ALPHABET), F.substr(moved, place, F.lit(1))) - 1
        return (rest * F.when(worth > 9, 100).otherwise(10) + worth) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what it looks like, what confirms it, what stands near it, its score without that."""

    pattern: str
    confirmed: Callable[[Column], Column]
    context: str
    score: float
    #: A character of every span: texts without it are not searched.
    sign: str = ""


#: In the order in which spans are listed.
KINDS = {
    "email": Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "mail|contact|write",
        0.7,
        "@",
    ),
    "ip": Kind(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _parts_fit_a_byte, r"\bip\b|address|host|server|login|client", 0.5),
    "card": Kind(
        r"[0-9](?<![0-9][ -]?[0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
        lambda value: F.call_function("luhn_check", _digits(value)),
        "card|visa|master|credit|debit|payment|cvv",
        0.6,
    ),
    "phone": Kind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
        r"phone|\btel|call|mobile|\bfax|whatsapp",
        0.6,
        "+",
    ),
    "iban": Kind(
        r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _mod_97,
        r"\biban\b|account|bank|transfer",
        0.7,
    ),
    "ssn": Kind(
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda value: ~value.rlike("^000|^666|^9|-00-|-0000$"),
        r"\bssn\b|social security|taxpayer",
        0.3,
    ),
}


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, with ``spans`` in place of ``text`` and all other columns as they are.

    ``spans`` is an array of (kind, start, end, value, score), by kind in the order
    of ``KINDS``, then by start.  Positions count code points from 0, the end is
    exclusive.  Each kind is searched on its own, from left to right without
    overlaps; what its check rejects is dropped.  A null or empty text has no
    spans.  Repeated rows are searched each.  A column named ``spans`` is replaced.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", "spans")]
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("body"),
    )
    nothing = F.array().cast("array<string>")
    found = texts.select(
        "*",
        *(
            F.when(F.contains("body", F.lit(k.sign)), F.regexp_extract_all("body", F.lit(k.pattern), F.lit(0))).otherwise(nothing).alias(name)
            for name, k in KINDS.items()
        ),
    )
    # What lies between the spans tells where they are and what stands near them.  The first entry keeps rows without spans.
    split = [
        F.struct(
            F.lit(n).alias("nth"),
            F.col(name).alias("values"),
            F.when(F.size(name) > 0, F.split("body", k.pattern, -1)).otherwise(nothing).alias("gaps"),
        )
        for n, (name, k) in enumerate(KINDS.items(), 1)
    ]
    anchor = F.struct(F.lit(0).alias("nth"), F.array(F.lit("")).alias("values"), F.array(F.lit("")).alias("gaps"))
    by_kind = found.select("row", "doc", F.inline(F.array(anchor, *split))).where(F.size("values") > 0)
    zipped = F.arrays_zip("values", "gaps", F.slice("gaps", F.lit(2), F.size("gaps")).alias("later"))
    one = by_kind.select("row", "doc", "nth", F.posexplode(zipped).alias("place", "at")).where("at.values IS NOT NULL")

    value, near = F.col("at.values"), F.concat_ws(" ", F.right("at.gaps", F.lit(NEAR)), F.left("at.later", F.lit(NEAR)))
    confirmed, score, kind = F.lit(False), F.lit(0.0), F.lit("")
    for n, (name, k) in enumerate(KINDS.items(), 1):
        this = F.col("nth") == n
        confirmed = F.when(this, k.confirmed(value)).otherwise(confirmed)
        score = F.when(this, k.score + F.when(near.rlike(f"(?i){k.context}"), CONTEXT_GAIN).otherwise(0.0)).otherwise(score)
        kind = F.when(this, F.lit(name)).otherwise(kind)
    checked = one.select(
        "row", "doc", "nth", "place", value.alias("value"), kind.alias("kind"), confirmed.alias("confirmed"), F.round(score, 2).alias("score"),
        F.char_length("at.gaps").alias("before"),
    )

    so_far = Window.partitionBy("row", "nth").orderBy("place")
    length = F.char_length("value")
    end = F.sum(F.col("before") + length).over(so_far)
    placed = checked.repartition("row").withColumn("end", end).withColumn("start", F.col("end") - length)
    span = F.struct("nth", "start", "end", "kind", "value", "score")
    spans = F.array_sort(F.collect_list(F.when(F.col("confirmed") & (F.col("score") >= LEAST_SCORE), span)))
    listed = F.transform(spans, lambda s: F.struct(*(s[f].alias(f) for f in ("kind", "start", "end", "value", "score"))))
    return placed.groupBy("row").agg(F.first("doc").alias("doc"), listed.alias("spans")).select("doc.*", "spans")


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
