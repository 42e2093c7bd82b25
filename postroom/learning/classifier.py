"""A classifier on hashed term features. Model size depends on the bucket and label counts, not on the row count."""

import math

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from postroom.learning.softmax import Softmax

MAIL_BUCKETS = 1 << 16
QUESTION_BUCKETS = 1 << 13

# Above this label count, the gradients that MLlib's logistic regression sends to the driver each iteration are too large.
SMALL_LABEL_SET_LIMIT = 64

_BAYES_SMOOTHING = 0.1
_REGRESSION_STEPS = 15
_REGRESSION_PENALTY = 0.15


def with_features(
    df: DataFrame,
    terms: Column,
    *passthrough_cols: Column | str,
    buckets: int = MAIL_BUCKETS
) -> DataFrame:
    """Return `passthrough_cols` plus `features`, a binary vector of the row's hashed terms.

    Feature extraction is more expensive than training, so materialize the result if it is read more than once.
    """
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=buckets, binary=True
    )
    return hashing_tf.transform(
        df.select(*passthrough_cols, terms.alias("_terms"))
    ).drop("_terms")


class Classifier:
    """Predicts a string `label` from `features`, trained on the rows with a non-null label.

    Naive Bayes trains in one pass. Logistic regression (`discriminative`) takes one pass per iteration and handles
    correlated terms better. With only one label, that label is always predicted; with none, `default` is.
    """

    def __init__(
        self, df: DataFrame, label: Column, default: str, discriminative: bool = False
    ):
        labelled_df = df.filter(label.isNotNull()).select(
            "features", label.alias("name")
        )
        label_counts = dict(labelled_df.groupBy("name").count().collect())
        self.labels = sorted(label_counts) or [default]
        self.model = None
        if len(label_counts) > 1:
            reg_param = _REGRESSION_PENALTY / math.sqrt(sum(label_counts.values()))
            train_df = labelled_df.withColumn(
                "label", array_position(lit(self.labels), col("name")) - 1
            )
            if not discriminative:
                self.model = NaiveBayes(smoothing=_BAYES_SMOOTHING).fit(train_df)
            elif len(label_counts) <= SMALL_LABEL_SET_LIMIT:
                estimator = LogisticRegression(
                    maxIter=_REGRESSION_STEPS, regParam=reg_param, standardization=False
                )
                self.model = estimator.fit(train_df)
            else:
                self.model = Softmax(
                    train_df,
                    [label_counts[name] for name in self.labels],
                    reg_param,
                    _REGRESSION_STEPS,
                )

    def _with(self, df: DataFrame, col_name: str, expr: Column) -> DataFrame:
        return self.model.transform(df).select(*df.columns, expr.alias(col_name))

    def with_prediction(self, df: DataFrame, col_name: str) -> DataFrame:
        """Add a column with the most likely label."""
        if self.model is None:
            return df.withColumn(col_name, lit(self.labels[0]))
        if isinstance(self.model, Softmax):
            return df.withColumn(
                col_name, get(lit(self.labels), self.model.prediction().cast("int"))
            )
        return self._with(
            df, col_name, get(lit(self.labels), col("prediction").cast("int"))
        )

    def with_probability(self, df: DataFrame, col_name: str, label: str) -> DataFrame:
        """Add the probability of `label`, rounded to six decimals because further digits depend on summation order."""
        if self.model is None or label not in self.labels:
            return df.withColumn(col_name, lit(float(label in self.labels)))
        if isinstance(self.model, Softmax):
            return df.withColumn(
                col_name, F.round(self.model.probability(self.labels.index(label)), 6)
            )
        return self._with(
            df,
            col_name,
            F.round(vector_to_array(col("probability"))[self.labels.index(label)], 6),
        )
