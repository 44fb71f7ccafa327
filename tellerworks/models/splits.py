"""Time-based train/test splits, so that a model is always tested on a later period than it was trained on."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerworks.functions.labels import first_match

TRAIN, TEST, SCORE = "TRAIN", "TEST", "SCORE"
IS_TRAINING = f"split = '{TRAIN}'"


def assign_split(is_before_cutoff: Column) -> Column:
    """Assign SCORE if `label` is null, TRAIN before the cutoff, and TEST otherwise, including for null dates."""
    return first_match(
        (F.isnull("label"), SCORE), (is_before_cutoff, TRAIN), otherwise=TEST
    ).alias("split")
