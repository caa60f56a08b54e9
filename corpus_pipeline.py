"""From raw documents to encoded training text, in five stages.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps;
``run`` writes each stage's result to the shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.line_dedup import drop_repeated_lines
from cadenza.llm.pieces import encode_pieces
from cadenza.llm.queries import fitted_quality
from cadenza.llm.simhash_dedup import drop_near_duplicates
from cadenza.llm.source_mixing import mix_sources
from cadenza.llm.tables import table
from cadenza.llm.text_quality import score_quality
from cadenza.session import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with a probability of 0.5 or more."""
    model = fitted_quality(docs, table(spark, data_dir, "labels"))
    return score_quality(docs, model, into="_good").where("_good >= 0.5").drop("_good")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share."""
    kept = drop_repeated_lines(docs).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their weights."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids, and whether decoding them restores the text."""
    return encode_pieces(docs).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
