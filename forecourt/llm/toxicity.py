"""Toxicity scores from a chain of linear classifiers.

The categories are learnt in order. Each model sees which telling words a text
has and what the earlier models said, so that it can use how categories go
together. In training, what earlier models said comes from models that were fitted without the row in question
(out of fold), as they would otherwise look better than they are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.storage import stored

_FOLDS = 3


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")


def _telling_words(rows: DataFrame, categories: list[str]) -> list[str]:
    """Words whose presence goes with a category, by the chi-squared statistic.

    Only words in at least four rows and beyond chance (15 is reached by one
    word in ten thousand) are taken. The sample bounds their number.
    """
    totals = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    words = rows.select(F.explode(F.array_distinct("words")).alias("word"), *categories).where("word <> ''")
    counts = words.groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n > 3")

    def strength(category: str) -> Column:
        share = (totals[category] or 0) / max(1, totals["n"])
        expected = F.col("n") * share
        spread = F.greatest(expected * (1 - share) * (1 - F.col("n") / totals["n"]), F.lit(1e-9))
        return (F.col(category) - expected) ** 2 / spread

    best = F.greatest(*(strength(c) for c in categories), F.lit(0))
    return [r["word"] for r in counts.where(best > 15).select("word").orderBy("word").collect()]


class ToxicityChain:
    """Fitted models in the order of their categories, with the limit for the last."""

    def __init__(self, words: list[str], models: list[tuple[str, LogisticRegressionModel | None]], limit: float):
        self.words, self.models, self.limit = words, models, limit

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``p_<category>`` for every category, and ``is_toxic``.

        Null and empty texts have no telling words and get the score of such
        texts. Every row is scored by its whole text; columns of the added names
        are replaced.
        """
        scored = _with_vector(docs.withColumn("_words", _words(text)), self.words, "_words")
        before: list[str] = []
        for category, model in self.models:
            scored = _predicted(scored, model, before, f"p_{category}")
            before.append(f"p_{category}")
        return scored.withColumn("is_toxic", F.col(before[-1]) >= self.limit).drop("_words", "_vector")


def _with_vector(rows: DataFrame, vocabulary: list[str], words: str) -> DataFrame:
    model = CountVectorizerModel.from_vocabulary(vocabulary or [""], inputCol=words, outputCol="_vector")
    return model.setBinary(True).transform(rows.drop("_vector"))


def _joined(rows: DataFrame, before: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=["_vector", *before], outputCol="_all").transform(rows.drop("_all"))


def _predicted(rows: DataFrame, model: LogisticRegressionModel | None, before: list[str], name: str) -> DataFrame:
    if model is None:
        return rows.withColumn(name, F.lit(0.0))
    scored = model.transform(_joined(rows, before))
    return scored.withColumn(name, vector_to_array("_probability")[1]).drop("_all", "_raw", "_probability", "_prediction")


def _sample(labelled: DataFrame, categories: list[str], most: int) -> DataFrame:
    """At most ``most`` rows, those with the smallest hash of their ``doc_id``.

    If there are more, the rarer kind of the last category gets a tenth of the
    places at least, as far as it has rows. ``weight`` is the number of rows that
    a row stands for, so that each kind keeps its share.
    """
    kind = categories[-1]
    counts = {r[kind]: r["count"] for r in labelled.groupBy(kind).count().collect()}
    total, rare = sum(counts.values()), min(counts, key=counts.get, default=0)
    if total <= most or len(counts) < 2:
        places = {k: most for k in counts}
    else:
        least = min(counts[rare], max(most * counts[rare] // total, most // 10, 1))
        places = {k: least if k == rare else most - least for k in counts}
    parts = [
        labelled.where(F.col(kind) == k).orderBy(F.xxhash64("doc_id"), *categories).limit(n)
        .withColumn("weight", F.lit(max(1.0, counts[k] / n)))
        for k, n in places.items()
    ]
    return reduce(DataFrame.union, parts, labelled.withColumn("weight", F.lit(1.0)).limit(0))


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = 20_000
) -> ToxicityChain:
    """Fit one model for each category of ``labels`` (0 or 1), in the given order.

    The models are fitted on at most ``most_rows`` labelled documents, with rows
    of both kinds of the last category. Labels
    without document and rows with null labels are left out. With no labelled
    row of each kind for the last category nothing is called toxic; without any
    labelled row all scores are 0.
    """
    labelled = labels.select("doc_id", *(F.col(c).cast("int") for c in categories)).dropna()
    chosen = _sample(labelled.distinct(), categories, most_rows)
    # At most ``most_rows`` labels are sent out, so that no text is shuffled.
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(stored(chosen)), "doc_id")
        .select("doc_id", _words("text").alias("words"), "weight", *categories)
        .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(_FOLDS)))
    )
    vocabulary = _telling_words(rows, categories)
    # The sample is small: few tasks make the many short passes of each fit faster.
    rows = stored(_with_vector(rows, vocabulary, "words").drop("words").coalesce(4))
    sizes = {r["fold"]: r["count"] for r in rows.groupBy("fold").count().collect()}
    models, before = [], []
    for category in categories:
        learner = LogisticRegression(
            labelCol=category, featuresCol="_all", weightCol="weight", regParam=0.01, family="binomial", maxIter=15, tol=1e-4,
            rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_prediction",
        )
        parts = []
        for fold in range(_FOLDS):
            others = any(size for other, size in sizes.items() if other != fold)
            model = learner.fit(_joined(rows.where(F.col("fold") != fold), before)) if others else None
            parts.append(_predicted(rows.where(F.col("fold") == fold), model, before, f"p_{category}"))
        models.append((category, learner.fit(_joined(rows, before)) if sizes else None))
        rows = stored(reduce(DataFrame.union, parts).coalesce(4))
        before.append(f"p_{category}")
    judged = rows.select(before[-1], categories[-1], "weight").toPandas().to_numpy(dtype=float)
    return ToxicityChain(vocabulary, models, _best_limit(*judged.T))


def _best_limit(scores: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> float:
    """The limit with the best F1 score, in the middle of the gap below it.

    No score reaches the limit if the rows are all of one kind, or if the scores
    tell so little that calling every row toxic would be best.
    """
    if len(np.unique(truth)) < 2:
        return float("inf")
    order = np.argsort(-scores, kind="stable")
    scores, hits, called = scores[order], np.cumsum((truth * weight)[order]), np.cumsum(weight[order])
    last = np.append(scores[1:] < scores[:-1], True)
    f1 = np.where(last, 2 * hits / (called + hits[-1]), -1)
    best = int(np.argmax(f1))
    return float((scores[best] + scores[best + 1]) / 2) if best + 1 < len(scores) else float("inf")
