"""Predict a listing's category from its title."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

# Feature hashing keeps the model size independent of the vocabulary. Most hash buckets stay empty, so the default
# smoothing of 1 per bucket would dominate the term counts of small categories.
NUM_HASH_FEATURES = 2**16
SMOOTHING = 0.01


@dataclass(frozen=True)
class TitleClassifier:
    """Multinomial naive Bayes over title tokens. ``stages`` is None if there was no training data."""

    stages: PipelineModel | None

    @classmethod
    def fit(cls, listings: DataFrame) -> "TitleClassifier":
        """Fit the classifier on clean listings, with one pass to index the labels and one to count terms."""
        label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
            listings
        )
        if not label_indexer.labels:
            return cls(None)
        stages = [
            RegexTokenizer(
                inputCol="text", outputCol="words", pattern=r"\p{L}+", gaps=False
            ),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=SMOOTHING),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=label_indexer.labels,
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(label_indexer.transform(_with_text(listings)))
        )

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_category``. A title with no tokens gets the most frequent category."""
        if self.stages is None:
            return listings.withColumn("predicted_category", lit(None).cast("string"))
        return self.stages.transform(_with_text(listings)).select(
            *listings.columns, "predicted_category"
        )


def accuracy_by_category(predictions: DataFrame) -> DataFrame:
    """Return the listing count and prediction accuracy for each true category."""
    is_correct = col("predicted_category") == col("category")
    return predictions.groupBy("category").agg(
        count("*").alias("listings"), avg(is_correct.cast("double")).alias("accuracy")
    )


def _with_text(listings: DataFrame) -> DataFrame:
    return listings.withColumn("text", coalesce("title", lit("")))
