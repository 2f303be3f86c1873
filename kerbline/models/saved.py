"""Persistence and scoring for the severity model and its preprocessing state."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import exists, isnull

from kerbline.models.experiment import predict_severity
from kerbline.operators.encoding import with_features
from kerbline.sources import filesystem
from kerbline.sources.warehouse import Warehouse

MODEL_NAME = "severity_model"


@dataclass(frozen=True)
class SeverityModel:
    """A random forest with its category encoding dictionary and the mean age used for imputation."""

    forest: RandomForestClassificationModel | None
    dictionary: DataFrame
    mean_age: int

    def save(self, warehouse: Warehouse) -> None:
        """Save all three artifacts as one version, so a forest is never loaded with another model's encodings."""
        with warehouse.new_version(MODEL_NAME, "model") as model_dir:
            self.dictionary.write.parquet(filesystem.child(model_dir, "dictionary"))
            filesystem.write_text(
                warehouse.spark,
                filesystem.child(model_dir, "mean_age"),
                str(self.mean_age),
            )
            if self.forest is not None:
                self.forest.save(filesystem.child(model_dir, "forest"))

    @classmethod
    def load(cls, warehouse: Warehouse) -> "SeverityModel":
        """Load the latest saved model from the warehouse."""
        spark = warehouse.spark
        model_dir = warehouse.require(MODEL_NAME, "the training job")
        forest_path = filesystem.child(model_dir, "forest")
        return cls(
            (
                RandomForestClassificationModel.load(forest_path)
                if filesystem.exists(spark, forest_path)
                else None
            ),
            spark.read.parquet(filesystem.child(model_dir, "dictionary")),
            int(filesystem.read_text(spark, filesystem.child(model_dir, "mean_age"))),
        )

    def score(self, merged_df: DataFrame) -> DataFrame:
        """Add ``actual`` and ``predicted``. Rows with an unknown category are flagged ``unseen`` and get no prediction."""
        features_df = with_features(merged_df, self.dictionary).withColumn(
            "unseen", exists("features", isnull)
        )
        return predict_severity(self.forest, features_df, self.dictionary)
