"""Toxicity by a chain of linear classifiers.

Categories are predicted one after another.  Each has a logistic regression over
the words of a text and the probabilities of all earlier categories.  While
training, a text's earlier probabilities come from models that haven't seen it
(out-of-fold predictions), as they will when unlabelled texts are scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.tables import stored

#: At most this many labelled documents are learned from, in random order.
SAMPLE_DOCUMENTS = 20_000
#: Words are told apart if this many documents have them; the most telling are kept.
MIN_DOCUMENTS = 5
VOCABULARY = 4_096
FOLDS = 3


def _words(text: Column) -> Column:
    """The distinct lower-cased words of a text; null has none."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))


def _telling_words(sample: DataFrame, categories: list[str]) -> list[str]:
    """The words whose presence shifts some category's share the most, in standard errors."""
    totals = sample.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in categories]).first()
    if not totals.n:
        return []
    seen = (sample.select(F.explode("_words").alias("word"), *categories).filter("word <> ''").groupBy("word")
            .agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in categories])
            .filter(F.col("n") >= MIN_DOCUMENTS))
    shifts = [F.abs(F.col(c) - F.col("n") * F.lit(float(totals[c])))
              / F.sqrt(F.col("n") * F.lit(max(1e-9, totals[c] * (1 - totals[c])))) for c in categories]
    top = seen.withColumn("shift", F.greatest(*shifts, F.lit(0.0))).orderBy(F.desc("shift"), "word").limit(VOCABULARY)
    return [r.word for r in top.select("word").collect()]


def _vectors(rows: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``rows`` with the presence of each word of the vocabulary in ``_counts``."""
    if not vocabulary:
        return rows
    return CountVectorizerModel.from_vocabulary(vocabulary, "_words", "_counts").setBinary(True).transform(rows)


@dataclass
class ToxicityChain:
    """Fitted models by category; a category with one label value has that instead of a model."""

    categories: list[str]
    vocabulary: list[str]
    models: list[LogisticRegressionModel | float]

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs``, which has a column ``text``, with the probability ``p_<category>`` of each category.

        Columns with these names are replaced, all others stay.  A null text is
        judged like an empty one; rows that share an id are judged each by its text.
        """
        found = [f"p_{c}" for c in self.categories]
        kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in found])
        rows = _vectors(docs.select(kept.alias("doc"), _words(F.col("text")).alias("_words")), self.vocabulary)
        for k, (category, model) in enumerate(zip(self.categories, self.models)):
            rows = _predicted(rows, self.categories[:k], category, model)
        return rows.select("doc.*", *found)


def _assembled(rows: DataFrame, earlier: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_counts", *[f"p_{c}" for c in earlier]], outputCol="_features").transform(rows)


def _predicted(rows: DataFrame, earlier: list[str], category: str, model: LogisticRegressionModel | float) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn(f"p_{category}", F.lit(model))
    out = model.transform(_assembled(rows, earlier))
    return out.withColumn(f"p_{category}", vector_to_array("_probability")[1]).drop("_features", "_probability")


def _fit(rows: DataFrame, earlier: list[str], category: str, vocabulary: list[str]) -> LogisticRegressionModel | float:
    share = rows.agg(F.avg(category)).first()[0]
    if share in (None, 0.0, 1.0) or not vocabulary:
        return float(share or 0.0)
    return LogisticRegression(
        featuresCol="_features", labelCol=category, probabilityCol="_probability", rawPredictionCol="", predictionCol="",
        regParam=1e-5, elasticNetParam=0.0, maxIter=40, standardization=False,
    ).fit(_assembled(rows, earlier).select("_features", category))


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ToxicityChain:
    """Learn ``categories`` (columns of ``labels`` with 0 and 1), in that order.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id``.  Labels
    that are null or neither 0 nor 1 are left out with their row, and of
    repeated ids one row counts; all documents with a labelled id are learned
    from.  Out-of-fold predictions also use words that were chosen without the
    labels of their fold.
    """
    valid = [F.col(c).isin(0, 1) for c in categories]
    chosen = labels.select("doc_id", *[F.col(c).cast("double").alias(c) for c in categories]).filter(
        F.col("doc_id").isNotNull())
    for condition in valid:
        chosen = chosen.filter(condition)
    chosen = chosen.groupBy("doc_id").agg(F.min(F.struct(*categories)).alias("l")).select("doc_id", "l.*")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    # SAMPLE_DOCUMENTS bounds what is broadcast.
    sample = stored(docs.select("doc_id", _words(F.col("text")).alias("_words")).join(F.broadcast(chosen), "doc_id")
                    .withColumn("fold", F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS))).repartition(8), "toxicity_sample")
    chain, rows = ToxicityChain(categories, _telling_words(sample, categories), []), sample
    if len(categories) > 1:
        words = [_telling_words(sample.filter(F.col("fold") != f), categories) for f in range(FOLDS)]
    for k, category in enumerate(categories):
        earlier = categories[:k]
        chain.models.append(_fit(_vectors(rows, chain.vocabulary), earlier, category, chain.vocabulary))
        if k < len(categories) - 1:
            parts = [_predicted(_vectors(rows.filter(F.col("fold") == f), words[f]), earlier, category,
                                _fit(_vectors(rows.filter(F.col("fold") != f), words[f]), earlier, category, words[f])
                                ).drop("_counts") for f in range(FOLDS)]
            out_of_fold = parts[0]
            for part in parts[1:]:
                out_of_fold = out_of_fold.unionByName(part)
            rows = stored(out_of_fold, "toxicity_features")
    return chain
