"""Machine learning queries over the ledger. Supervised queries persist their trained model in a store."""

from pyspark.sql import DataFrame, SparkSession

from tellerworks.jobs.models import train
from tellerworks.models import anomalies, clusters
from tellerworks.queries.context import AS_OF, create_analysis, create_store
from tellerworks.sources.tables import Tables


def _train_model(spark: SparkSession, input_dir: str, model_name: str) -> DataFrame:
    return train(
        create_store(spark, input_dir),
        model_name,
        Tables.in_folder(spark, input_dir),
        AS_OF,
    )


def fraud_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that an analyst would confirm each transaction as fraud."""
    return _train_model(spark, input_dir, "fraud_model")


def late_payment_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each instalment is paid late or not in full."""
    return _train_model(spark, input_dir, "late_payment_model")


def churn_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each active customer churns, defined as 90 days of inactivity."""
    return _train_model(spark, input_dir, "churn_model")


def category_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the most likely category of each transaction."""
    return _train_model(spark, input_dir, "category_model")


def customer_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign customers to five clusters and return them alongside their rule-based segments."""
    return clusters.customer_clusters(create_analysis(spark, input_dir).segments)


def spending_anomalies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank debits not flagged by any fraud rule by how anomalous they are for their account."""
    analysis = create_analysis(spark, input_dir)
    return anomalies.spending_anomalies(
        analysis.ledger.transactions, analysis.ledger.accounts, analysis.flags
    )
