"""The corpus operators over the tables of a data folder: each is ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.exact_dedup import exact_duplicates
from cadenza.llm.lexical_search import ranked_search
from cadenza.llm.line_dedup import drop_repeated_lines
from cadenza.llm.personal_data import as_text, personal_data
from cadenza.llm.pieces import encode_pieces
from cadenza.llm.simhash_dedup import near_duplicates
from cadenza.llm.source_mixing import with_copies
from cadenza.llm.tables import TooFewLabels, held_out, labelled_sample, table
from cadenza.llm.text_quality import QualityModel, fit_quality, score_quality
from cadenza.llm.token_alignment import align_tokens, count_links
from cadenza.llm.token_counts import length_histogram, with_token_count
from cadenza.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cadenza.llm.vector_search import nearest
from cadenza.llm.web_archive import merge_runs, read_archives, write_archives

#: Labelled texts of each class that a classifier is fitted on, and the longest one it takes.
FIT_ROWS = 1500
FIT_BYTES = 64_000


def fitted_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | float:
    """The quality model of a corpus, from a bounded sample of its labelled texts.

    Without enough texts of both classes it is the share of good ones, and 1 where
    no text is labelled, so that nothing is rejected for want of labels.
    """
    share = labels.where(~held_out()).agg(F.avg("quality")).first()[0]
    try:
        return fit_quality(labelled_sample(docs, labels, "quality", FIT_ROWS, FIT_BYTES), share)
    except TooFewLabels:
        return 1.0 if share is None else float(share)


def fitted_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | float:
    """The toxicity model of a corpus, from a bounded sample of its labelled texts.

    Without texts of both classes it is the share of toxic ones, 0 where no text is
    labelled.
    """
    try:
        return fit_toxicity(labelled_sample(docs, labels, "toxic", FIT_ROWS, FIT_BYTES))
    except TooFewLabels:
        return float(labels.where(~held_out()).agg(F.avg("toxic")).first()[0] or 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being good text; 0.5 and more is predicted good."""
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, fitted_quality(docs, table(spark, data_dir, "labels")), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn."""
    mixed = with_copies(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document has and loses, and a digest of the text that is left."""
    docs = drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stands for all of equal text."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them restores the text."""
    pieces = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"))
    return pieces.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "restored")


def context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that every context limit holds, cuts or leaves out."""
    return length_histogram(with_token_count(table(spark, data_dir, "documents")))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document that near copies lead to."""
    groups = near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of being toxic; 0.7 and more is predicted toxic."""
    docs = table(spark, data_dir, "documents")
    scored = score_toxicity(docs, fitted_toxicity(docs, table(spark, data_dir, "labels")), into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back, in order of URL key and time.

    The table has no capture times; pages count as captured a second apart, in
    order of their ids.
    """
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.timestamp_seconds(F.lit(1_577_836_800) + F.col("page_id")).alias("captured"), F.col("html").alias("payload")
    )
    history = merge_runs(read_archives(write_archives(pages)))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "file", "offset")


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers stand to each other in every document."""
    aligned = align_tokens(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents nearest in words to every benchmark item."""
    return ranked_search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of those that need no words near them."""
    plain = ("email", "ip", "card", "phone")
    found = personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*plain))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in plain]
    return found.select("doc_id", *counts, F.sha2(as_text(base).cast("binary"), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
