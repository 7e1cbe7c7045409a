"""Operator modality classification from expense profiles, using multinomial logistic regression."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, avg, col, count, isnull, lit, right, when

from claimbook.models.profiles import (
    build_expense_profiles,
    index_distinct_values,
    with_feature_vector,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize, new_scratch_path

# Operators whose ID ends in one of these digits are held out to measure accuracy.
TEST_SPLIT_SUFFIXES = ("0", "5")


def predict_modality(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Predict the modality of every operator with filings, fitting on the 'train' split only."""
    is_test = right("reg_ans", lit(1)).isin(*TEST_SPLIT_SUFFIXES)
    split = (
        when(isnull("modalidade"), "unknown").when(is_test, "test").otherwise("train")
    )
    operators = build_expense_profiles(facts).join(
        dimension.select("reg_ans", "modalidade"), "reg_ans", "left"
    )
    operators = materialize(operators.withColumn("data_split", split))
    is_train = col("data_split") == "train"
    columns = ["reg_ans", "modalidade", "data_split"]

    labels, num_classes = index_distinct_values(
        operators.filter(is_train).select("modalidade")
    )
    if num_classes < 2:
        confidence = lit(1.0 if num_classes else None).cast("double")
        scored = operators.select(
            *columns, *alias_columns(index=lit(0), confidence=confidence)
        )
    else:
        operators = with_feature_vector(operators)
        train = lookup_join(
            operators.filter(is_train), labels, "modalidade", "inner"
        ).withColumnRenamed("index", "label")
        confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
        scored = _fit_model(train).transform(operators)
        scored = scored.select(
            *columns,
            *alias_columns(index=col("prediction").cast("int"), confidence=confidence)
        )
    return lookup_join(scored, labels.toDF("predicted", "index"), "index").select(
        *columns, "predicted", "confidence"
    )


def _fit_model(train: DataFrame) -> LogisticRegressionModel:
    model = LogisticRegression(
        family="multinomial", regParam=0.01, maxIter=50, tol=1e-4
    ).fit(train)
    if model.numClasses > 2:
        return model
    # A binary model's training summary references the session, which breaks task serialization. Save and reload to drop it.
    path = new_scratch_path(train.sparkSession)
    model.save(path)
    return LogisticRegressionModel.load(path)


def compute_test_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the operator count and prediction accuracy of the 'test' split."""
    is_correct = (col("predicted") == col("modalidade")).cast("int")
    test_predictions = predictions.filter(col("data_split") == "test")
    return test_predictions.agg(
        *alias_columns(operators=count("*"), accuracy=F.round(avg(is_correct), 3))
    )
