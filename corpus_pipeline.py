"""From raw documents to a sharded training mix.

Each stage takes (spark, docs, folder), works on all rows that the stage before
it kept and returns a DataFrame with the columns of ``documents``; the last one
adds each row's shard.  ``run`` writes every stage's result and reads it back.
Every row is a document of its own, also if its id is null or repeated: stages
that decide on documents give each row a key and find it again by that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadaudit.llm.decontamination import find_contamination
from loadaudit.llm.jobs import SHARDS, TOXICITY_CATEGORIES, is_toxic
from loadaudit.llm.mixing import mix_sources
from loadaudit.llm.ngram_join import ngram_jaccard_components
from loadaudit.llm.sharding import assign_shards
from loadaudit.llm.tables import stored
from loadaudit.llm.toxicity import fit_toxicity_chain
from loadaudit.llm.words import PLAIN, with_word_counts
from loadaudit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't find toxic."""
    chain = fit_toxicity_chain(docs, read_table(spark, folder, "labels"), TOXICITY_CATEGORIES)
    return chain.score(docs).filter(~is_toxic()).select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` in ``doc`` with a ``row`` of its own, stored so that it stays the same on every read."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return stored(docs.select(whole.alias("doc"), F.monotonically_increasing_id().alias("row")), "keyed_documents")


def texts_by_row(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one."""
    keyed = with_row_keys(docs)
    groups = ngram_jaccard_components(texts_by_row(keyed)).select(F.col("doc_id").alias("row"), "component_id")
    groups = stored(groups.join(keyed.select("row", F.col("doc.doc_id").alias("doc_id")), "row"), "near_duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first["row"].alias("row"))
    found = stored(groups.join(kept, "row", "left_anti").select("row"), "duplicates")
    return keyed.join(found, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    keyed = with_row_keys(docs)
    found = find_contamination(texts_by_row(keyed), read_table(spark, folder, "benchmark"))
    found = stored(found.filter("n_hit > 0").select(F.col("doc_id").alias("row")), "contaminated")
    return keyed.join(found, "row", "left_anti").select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources by target weights takes it.

    Rows are found again by a hash of what the mix goes by, so no second copy of
    the documents is stored; rows alike in that share what is taken of them.
    """
    by = [F.col(c) for c in ("doc_id", "source", "text")]
    key = F.xxhash64(*by, *[c.isNull() for c in by]).alias("row")
    copies = mix_sources(with_word_counts(docs.select(*by, key), PLAIN, "size"), ["row"])
    taken = stored(copies.groupBy("row").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows")), "copies")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    place = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    shared = docs.select(whole, key).join(taken.filter("copies > 0"), "row").withColumn("place", place)
    times = F.expr("int(place * copies div rows - (place - 1) * copies div rows)")
    return shared.withColumn("copy", F.explode(F.array_repeat(F.lit(1), times))).select("doc.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document with its shard; copies of a document share one.  Those without an id go by their text."""
    return assign_shards(docs, F.coalesce("doc_id", F.xxhash64("text")), SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
