"""Binary classification using logistic regression on hashed features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from martloom.storage.scratch import scratch_folder


def add_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    output_col: str,
    *,
    slots: int,
    effect_size: float,
) -> DataFrame:
    """Train on `train_df` and add the probability of boolean `label_col` to `df` as `output_col`.

    String and boolean features are categorical; numeric features must be finite. All features are
    hashed into `slots` buckets, so the model size is fixed and null or unseen values need no
    special handling. `effect_size` is the prior standard deviation of the coefficients. It sets
    the L2 regularization that prevents overfitting to rare values.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return df.withColumn(output_col, lit((positive_count + 1) / (row_count + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=slots
    )
    estimator = LogisticRegression(
        regParam=1 / (row_count * effect_size**2),
        standardization=False,
        maxIter=25,
        tol=1e-4,
    )
    labelled_df = hasher.transform(train_df).select(
        "features", col(label_col).cast("double").alias("label")
    )
    # Save and reload the model to drop its training summary. The summary would serialize the whole
    # SparkSession into every task, which fails once the session has observed a metric.
    model_path = (scratch_folder(df.sparkSession, "model") / output_col).path
    estimator.fit(labelled_df).save(model_path)
    scored_df = LogisticRegressionModel.load(model_path).transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )
