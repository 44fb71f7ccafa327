"""Train supervised models, save them to a store, and run batch scoring with the saved models."""

from collections.abc import Callable
from datetime import datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tellerworks.models.category import CategoryModel, category_examples
from tellerworks.models.churn import churn_examples
from tellerworks.models.fraud import fraud_examples
from tellerworks.models.late_payment import late_payment_examples
from tellerworks.models.logistic import LogisticModel
from tellerworks.models.splits import SCORE, TEST, TRAIN
from tellerworks.operators.segments import CHURN_DAYS
from tellerworks.sources.store import Store
from tellerworks.sources.tables import Tables

# Number of most recent days held out for testing. Instalments are monthly, so they need a longer window.
TRANSACTION_TEST_DAYS = 90
INSTALMENT_TEST_DAYS = 180


class ModelTask(NamedTuple):
    """A model class, a function that builds its examples as of a given time, and its prediction column name."""

    model: type[LogisticModel] | type[CategoryModel]
    examples: Callable[[Tables, datetime], DataFrame]
    prediction: str


def _midnight_days_before(as_of: datetime, days_back: int) -> datetime:
    return datetime.combine(as_of.date() - timedelta(days=days_back), time.min)


def _build_fraud_examples(tables: Tables, as_of: datetime) -> DataFrame:
    test_start = _midnight_days_before(as_of, TRANSACTION_TEST_DAYS)
    return fraud_examples(
        tables.transactions, tables.accounts, tables.fraud_reviews, test_start
    )


def _build_late_payment_examples(tables: Tables, as_of: datetime) -> DataFrame:
    test_start = _midnight_days_before(as_of, INSTALMENT_TEST_DAYS).date()
    return late_payment_examples(
        tables.loan_payments, tables.accounts, tables.customers, test_start
    )


def _build_churn_examples(tables: Tables, as_of: datetime) -> DataFrame:
    as_of_date = as_of.date()
    churn_window = timedelta(days=CHURN_DAYS)
    cutoffs = {
        TRAIN: as_of_date - 2 * churn_window,
        TEST: as_of_date - churn_window,
        SCORE: as_of_date,
    }
    return churn_examples(
        tables.customers, tables.accounts, tables.transactions, cutoffs
    )


def _build_category_examples(tables: Tables, as_of: datetime) -> DataFrame:
    return category_examples(
        tables.transactions,
        tables.categories,
        _midnight_days_before(as_of, TRANSACTION_TEST_DAYS),
    )


TASKS = {
    "fraud_model": ModelTask(LogisticModel, _build_fraud_examples, "fraud_probability"),
    "late_payment_model": ModelTask(
        LogisticModel, _build_late_payment_examples, "late_probability"
    ),
    "churn_model": ModelTask(LogisticModel, _build_churn_examples, "churn_probability"),
    "category_model": ModelTask(
        CategoryModel, _build_category_examples, "predicted_category_id"
    ),
}


def train(store: Store, name: str, tables: Tables, as_of: datetime) -> DataFrame:
    """Fit the model `name` and save it to the store. Returns every example with its split, label and prediction."""
    task = TASKS[name]
    examples_df = task.examples(tables, as_of)
    model = task.model.fit(examples_df)
    model.save(store, name)
    return model.score(examples_df, task.prediction)


def score(store: Store, name: str, tables: Tables, as_of: datetime) -> DataFrame:
    """Score `tables` with the model `name` previously saved by `train`."""
    task = TASKS[name]
    return task.model.load(store, name).score(
        task.examples(tables, as_of), task.prediction
    )
