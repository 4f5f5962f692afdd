"""Person type classification (individual or company) for customers whose type is missing or invalid."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    floor,
    ifnull,
    log2,
    size,
    split,
    when,
)

from recordlake.functions.dates import completed_years
from recordlake.functions.text import comparable
from recordlake.plans.customers import country, get_current_rows, income, person_type
from recordlake.plans.models import training
from recordlake.plans.models.training import TRAIN, Scored, share_of, token
from recordlake.schema import BIRTH_DATE, KEY, PERSON_TYPES
from recordlake.sources.scratch import materialize

INDIVIDUAL, COMPANY = PERSON_TYPES

_NUM_FEATURES = 2**14
# L2 regularization strength, as a pseudo-count of customers. Prevents overfitting to rare words.
_PRIOR_CUSTOMERS = 2.0


def build_features(history: DataFrame, run_date: date) -> DataFrame:
    """Return each customer's ``known_type``, ``split`` and hashed ``features`` for name, age, income and country."""
    name_tokens = split(comparable("nm_cliente"), "[ ,.]+")
    age = completed_years(BIRTH_DATE, run_date)
    log2_income = log2(income())
    attribute_tokens = array(
        token("words", size(name_tokens)),
        token("age", floor(age / 4)),
        token("decade", floor((age + 2) / 10)),
        token("income", floor(log2_income * 2)),
        token("income band", floor(log2_income + 0.25)),
        token("country", country()),
    )
    tokens = concat(
        attribute_tokens, ifnull(name_tokens, array().cast("array<string>"))
    )
    customers = training.with_hashed_features(
        get_current_rows(history), tokens, _NUM_FEATURES
    )
    return customers.withColumn("known_type", person_type()).select(
        KEY,
        training.split_of("known_type", KEY, "infer").alias("split"),
        "known_type",
        "features",
    )


def train(customers: DataFrame, model_path: str) -> None:
    """Fit a logistic regression with balanced class weights and save the model to a new directory."""
    is_company = col("known_type") == COMPANY
    total, company_count = (
        customers.filter(col("split") == TRAIN)
        .agg(count("*"), count_if(is_company))
        .first()
    )
    class_weight = when(is_company, total / 2 / max(company_count, 1)).otherwise(
        total / 2 / max(total - company_count, 1)
    )
    labelled = customers.withColumns(
        {"label": is_company.cast("double"), "weight": class_weight}
    )
    regression = LogisticRegression(
        regParam=_PRIOR_CUSTOMERS / max(total, 1),
        standardization=False,
        weightCol="weight",
        maxIter=50,
        tol=1e-4,
    )
    regression.fit(
        training.training_rows(labelled, KEY, _NUM_FEATURES, [0.0, 1.0])
    ).save(model_path)


def predict(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``company_score`` and ``predicted_type`` using the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(customers)
    return (
        predictions.select(
            *customers.columns,
            vector_to_array(col("probability"))[1].alias("company_score"),
        )
        .withColumn(
            "predicted_type",
            when(col("company_score") >= 0.5, COMPANY).otherwise(INDIVIDUAL),
        )
        .drop("features")
    )


def infer_person_types(
    history: DataFrame, model_path: str, report_path: str, run_date: date
) -> Scored:
    """Train the model, score every customer and report per-class recall."""
    customers = materialize(build_features(history, run_date))
    train(customers, model_path)
    recall_metrics = {
        f"recall_{label}": share_of(
            col("known_type") == label, col("predicted_type") == label
        )
        for label in PERSON_TYPES
    }
    return training.evaluate(
        predict(customers, model_path), recall_metrics, report_path
    )
