"""Token totals for every context limit, from one exact histogram of lengths.

Documents are encoded once and only their lengths leave the tasks.  The
histogram has one row per length that occurs; running sums over it, taken in
blocks of lengths so that no task orders them all, answer how many documents
and tokens fit a limit, where the quantiles lie, and what truncation keeps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import stored

#: Lengths whose running sums one task takes together.
BLOCK = 4096
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(ranks: bytes):
    """The encoder of a rank file: lines of a token in base64 and its rank."""
    import base64

    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={})


def with_token_count(docs: DataFrame, rank_file: str | None = None, into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null and empty texts have 0.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_pair_encoding(ranks.value)
        for texts in batches:
            yield pd.Series([len(encoder.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col("text")))


def length_histogram(lengths: DataFrame, length: str = "n_tokens") -> DataFrame:
    """What each context limit means for the corpus: one row per length that occurs.

    Columns: context_limit; documents of exactly that length; documents_within
    and tokens_within, those no longer than the limit; documents_over and
    tokens_over, those beyond it; quantile, the share of documents within; total
    tokens; tokens_truncated, what stays when longer documents are cut at the
    limit.  Limits between two lengths follow from the row below: truncation
    grows by documents_over for every token more.  Null lengths take no part.
    """
    counts = (
        lengths.where(F.col(length).isNotNull())
        .groupBy(F.col(length).cast("long").alias("context_limit"))
        .agg(F.count(F.lit(1)).alias("documents"))
        .withColumn("tokens", F.col("documents") * F.col("context_limit"))
        .withColumn("block", F.floor(F.col("context_limit") / BLOCK))
    )
    counts = stored(counts, "length-histogram")
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = counts.join(blocks, "block").select(
        "*",
        (F.coalesce(F.sum("documents").over(longer), F.lit(0)) + F.col("later_documents")).alias("documents_over"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_tokens")).alias("tokens_over"),
    )
    within = F.col("all_documents") - F.col("documents_over")
    return suffix.select(
        "context_limit",
        "documents",
        within.alias("documents_within"),
        (F.col("all_tokens") - F.col("tokens_over")).alias("tokens_within"),
        "documents_over",
        "tokens_over",
        (within / F.col("all_documents")).alias("quantile"),
        F.col("all_tokens").alias("tokens"),
        (F.col("all_tokens") - F.col("tokens_over") + F.col("documents_over") * F.col("context_limit")).alias("tokens_truncated"),
    )
