"""Income imputation for customers whose income is missing or invalid."""

from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    nullif,
    percentile_approx,
    substring_index,
    when,
)

from recordlake.functions.dates import completed_years
from recordlake.functions.text import comparable
from recordlake.plans.customers import country, get_current_rows, income, person_type
from recordlake.plans.models import training
from recordlake.plans.models.training import Scored, token
from recordlake.schema import BIRTH_DATE, KEY
from recordlake.sources.scratch import materialize

_NUM_FEATURES = 2**14
# Huber threshold beyond which the loss is linear. Limits the effect of log-scale outliers such as incomes in cents.
_OUTLIER_ERRORS = 1.35
# L2 regularization strength, as a pseudo-count of average customers added to each city, country or age group.
_PRIOR_CUSTOMERS = 4.0


def build_features(history: DataFrame, run_date: date) -> DataFrame:
    """Return each customer's ``known_income``, ``split`` and hashed ``features`` for location, person type and age."""
    customer_type = person_type()
    age = completed_years(BIRTH_DATE, run_date)
    legal_form = when(
        customer_type.isNull(), substring_index(comparable("nm_cliente"), " ", -1)
    )
    tokens = array(
        token("country", country()),
        token("city", comparable("nm_cidade_cliente")),
        token("type", customer_type),
        token("form", legal_form),
        token("age", customer_type, floor(age / 10)),
    )
    customers = training.with_hashed_features(
        get_current_rows(history), tokens, _NUM_FEATURES
    )
    return customers.withColumn("known_income", nullif(income(), lit(0.0))).select(
        KEY,
        training.split_of("known_income", KEY, "impute").alias("split"),
        "known_income",
        "features",
    )


def train(customers: DataFrame, model_path: str) -> None:
    """Fit a Huber regression on log income and save the model to a new directory."""
    training_data = training.training_rows(
        customers.withColumn("label", log("known_income")),
        KEY,
        _NUM_FEATURES,
        [0.0, 1.0],
    )
    regression = LinearRegression(
        loss="huber",
        epsilon=_OUTLIER_ERRORS,
        regParam=_PRIOR_CUSTOMERS / training_data.count(),
        standardization=False,
        weightCol="weight",
        maxIter=50,
        tol=1e-4,
    )
    regression.fit(training_data).save(model_path)


def predict(customers: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_income`` using the saved model."""
    predictions = LinearRegressionModel.load(model_path).transform(customers)
    clipped_log_income = greatest(least("prediction", lit(700.0)), lit(-700.0))
    return predictions.withColumn("predicted_income", exp(clipped_log_income)).drop(
        "features", "prediction"
    )


def impute_incomes(
    history: DataFrame, model_path: str, report_path: str, run_date: date
) -> Scored:
    """Train the model, score every customer and report the median absolute log error."""
    customers = materialize(build_features(history, run_date))
    train(customers, model_path)
    abs_log_error = F.abs(log("predicted_income") - log("known_income"))
    return training.evaluate(
        predict(customers, model_path),
        {"median_log_error": percentile_approx(abs_log_error, 0.5)},
        report_path,
    )
