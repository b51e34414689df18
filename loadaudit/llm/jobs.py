"""The corpus operators applied to the tables of a folder.

Each job is a function of (spark, folder), reads ``<folder>/<table>.parquet``
and returns one row per document, page or vector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadaudit.llm.decontamination import find_contamination
from loadaudit.llm.embedding_dedup import near_duplicate_vectors
from loadaudit.llm.importance import resample_by_importance
from loadaudit.llm.language_id import identify_languages
from loadaudit.llm.language_model import score_texts
from loadaudit.llm.mixing import mix_sources
from loadaudit.llm.ngram_join import ngram_jaccard_components
from loadaudit.llm.sharding import assign_shards
from loadaudit.llm.substring_dedup import remove_repeated_passages
from loadaudit.llm.suffix_dedup import remove_repeated_strings
from loadaudit.llm.toxicity import fit_toxicity_chain
from loadaudit.llm.warc import normalise_archives, read_archives, revisits, write_archives
from loadaudit.llm.words import PLAIN, with_word_counts
from loadaudit.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]
# The labels there are; what a document's quality says about it helps to judge its tone.
TOXICITY_CATEGORIES = ["quality", "toxic"]


def is_toxic() -> Column:
    """The decision on documents with scores."""
    return F.col("p_toxic") >= 0.5


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of near duplicates by word 5-grams."""
    return ngram_jaccard_components(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words inside passages of benchmark items, and the items."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard."""
    docs = read_table(spark, folder, "documents").select("doc_id")
    return assign_shards(docs, F.col("doc_id"), SHARDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, normalised and read back."""
    written = write_archives(read_table(spark, folder, "pages"))
    return read_archives(normalise_archives(revisits(written))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that an earlier document has already, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources by target weights takes from every document."""
    sizes = with_word_counts(read_table(spark, folder, "documents").select("doc_id", "source", "text"), PLAIN, "size")
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of good quality and of toxicity, and the decision."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    chain = fit_toxicity_chain(docs, read_table(spark, folder, "labels"), TOXICITY_CATEGORIES)
    return chain.score(docs).select("doc_id", *[f"p_{c}" for c in TOXICITY_CATEGORIES], is_toxic().alias("toxic"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links and component among vectors of the same label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability by a model that learns from six sevenths of them."""
    return score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labelled ones."""
    return identify_languages(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight by how much its wording is the benchmark's, and the ranks of the twentieth drawn by it."""
    return resample_by_importance(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes inside long strings that occur more than once, and a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
