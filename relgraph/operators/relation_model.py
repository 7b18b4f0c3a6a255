"""A learned relation class for contact names the keyword rules leave at 0.

Names that the rules do classify (classes 1-7) are the training labels.  Each
distinct cleaned name becomes a bag of character unigrams and bigrams, hashed
into a sparse vector, and a multinomial naive Bayes model is fitted on them.
Fitting is one distributed aggregation of per-class feature counts, and
scoring is a map over the unclassified names, so both scale with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.names import UNCLASSIFIED

HASH_FEATURES = 1 << 16
SMOOTHING = 0.5


def name_features(names: DataFrame) -> DataFrame:
    """Adds ``chars`` (one element per character) to a table with column ``contact_name``."""
    return names.withColumn("chars", F.split(F.col("contact_name"), "", -1))


def _model() -> Pipeline:
    # Class codes become dense label indices for the model and are mapped back
    # afterwards, whichever of the codes 1-7 occur in the training names.
    labels = StringIndexer(inputCol="relation_code", outputCol="label", stringOrderType="alphabetAsc")
    bigrams = NGram(n=2, inputCol="chars", outputCol="bigrams")
    unigram_tf = HashingTF(inputCol="chars", outputCol="tf1", numFeatures=HASH_FEATURES)
    bigram_tf = HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=HASH_FEATURES)
    features = VectorAssembler(inputCols=["tf1", "tf2"], outputCol="features")
    bayes = NaiveBayes(modelType="multinomial", smoothing=SMOOTHING, labelCol="label",
                       featuresCol="features", weightCol="weight")
    return Pipeline(stages=[labels, bigrams, unigram_tf, bigram_tf, features, bayes])


def labelled_names(contact: DataFrame) -> DataFrame:
    """Distinct non-empty cleaned names with a rule class 1-7, weighted by their row count."""
    return (contact.where((F.col("relation") != UNCLASSIFIED) & (F.length("contact_name") > 0))
            .groupBy("contact_name", "relation").agg(F.count(F.lit(1)).cast("double").alias("weight"))
            .withColumn("relation_code", F.col("relation").cast("string")))


def unclassified_names(contact: DataFrame) -> DataFrame:
    """Distinct non-empty cleaned names the rules leave at 0, with their row count."""
    return (contact.where((F.col("relation") == UNCLASSIFIED) & (F.length("contact_name") > 0))
            .groupBy("contact_name").agg(F.count(F.lit(1)).alias("rows")))


@dataclass
class RelationModel:
    """A fitted name classifier."""

    model: PipelineModel

    def predict(self, names: DataFrame) -> DataFrame:
        """Adds ``predicted_relation`` and its ``confidence`` to a table of ``contact_name``."""
        codes = self.model.stages[0].labelsArray[0]
        names = names.withColumn("relation_code", F.lit(codes[0]))
        scored = self.model.transform(name_features(names))
        scored = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=codes).transform(scored)
        probs = vector_to_array("probability")
        return (scored.withColumn("predicted_relation", F.col("predicted_code").cast("int"))
                .withColumn("confidence", F.array_max(probs))
                .drop("chars", "bigrams", "tf1", "tf2", "features", "rawPrediction", "probability", "prediction",
                      "predicted_code", "relation_code", "label"))


def fit_relation_model(labelled: DataFrame) -> RelationModel:
    """Fits the name classifier on (contact_name, label, weight) rows."""
    return RelationModel(_model().fit(name_features(labelled)))


def relation_name_classifier(contact: DataFrame) -> DataFrame:
    """Learned class for each unclassified contact name.

    Input is the contact edge table.  Returns contact_name, rows (edge rows
    carrying the name), predicted_relation (1-7) and confidence (the model's
    probability of that class).
    """
    model = fit_relation_model(labelled_names(contact))
    return (model.predict(unclassified_names(contact))
            .select("contact_name", "rows", "predicted_relation", "confidence"))
