"""Classify transactions by their text so that uncategorised spending can be included in reports.

Naive Bayes fits in a single pass, and feature hashing keeps the model size fixed regardless of the number of
merchants.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerworks.errors import MissingTableError
from tellerworks.functions.dates import timestamp_ntz_lit
from tellerworks.models.splits import IS_TRAINING, assign_split
from tellerworks.plans.joins import with_exists_flag
from tellerworks.plans.sizes import (
    coalesce_to_large_partitions,
    repartition_across_cores,
)
from tellerworks.sources.store import Store

NUM_HASH_FEATURES = 2**14

# Words from the description and merchant name, plus the transaction type crossed with channel and amount bucket.
_TERMS_SQL = r"""
array_union(
    regexp_extract_all(lower(concat_ws(' ', description, merchant_name)), r'\p{L}+', 0),
    array(concat_ws(' via ', txn_type, channel), concat_ws(' of ', txn_type, string(round(log1p(abs(amount))))))
) AS terms
"""


def category_examples(
    transactions: DataFrame, categories: DataFrame, test_from: datetime
) -> DataFrame:
    """Build one example per transaction, labelled with its category if that exists in `categories`."""
    checked_df = with_exists_flag(
        transactions, categories, "category_id", "is_known", spread_by="transaction_id"
    )
    return (
        repartition_across_cores(checked_df)
        .withColumn("label", F.expr("if(is_known, category_id, NULL)"))
        .select(
            "transaction_id",
            assign_split(F.col("txn_date") < timestamp_ntz_lit(test_from)),
            "label",
            F.expr(_TERMS_SQL),
        )
    )


def _hash_terms(examples: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(examples)


def _id_array_literal(category_ids: Sequence[int]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(str, category_ids))}) AS array<bigint>)")


@dataclass(frozen=True)
class CategoryModel:
    """The category ids seen in training, and a classifier over their indices if there are at least two."""

    category_ids: Sequence[int]
    classifier: NaiveBayesModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> "CategoryModel":
        """Fit the model on the TRAIN split."""
        train_df = examples.where(IS_TRAINING)
        category_ids = sorted(
            label for (label,) in train_df.select("label").distinct().collect()
        )
        if len(category_ids) < 2:
            return cls(category_ids, None)
        label_index = (
            F.array_position(_id_array_literal(category_ids), F.col("label")) - 1
        )
        estimator = NaiveBayes(smoothing=0.01, probabilityCol="", rawPredictionCol="")
        return cls(
            category_ids,
            estimator.fit(
                _hash_terms(
                    coalesce_to_large_partitions(train_df).withColumn(
                        "label", label_index
                    )
                )
            ),
        )

    def score(self, examples: DataFrame, output_col: str) -> DataFrame:
        """Add each example's predicted category as `output_col` and drop `terms`."""
        if self.classifier is None:
            predictions = examples.withColumn("prediction", F.lit(0))
        else:
            predictions = self.classifier.transform(_hash_terms(examples))
        category_id = F.get(
            _id_array_literal(self.category_ids), F.col("prediction").cast("int")
        )
        return predictions.select(
            *examples.columns, category_id.alias(output_col)
        ).drop("terms")

    def save(self, store: Store, name: str) -> None:
        """Save the model under `name`, overwriting any previous version."""
        folder = None
        if self.classifier is not None:
            self.classifier.save(path := store.new_folder(name))
            folder = store.relative(path)
        with store.commit():
            store.set_mark(
                name, {"category_ids": list(self.category_ids), "classifier": folder}
            )

    @classmethod
    def load(cls, store: Store, name: str) -> "CategoryModel":
        """Load the model saved under `name`."""
        metadata = store.mark(name)
        if metadata is None:
            raise MissingTableError(
                f"No model {name} has been saved in the store at {store.root}."
            )
        folder = metadata["classifier"]
        return cls(
            metadata["category_ids"],
            folder and NaiveBayesModel.load(store.resolved(folder)),
        )
