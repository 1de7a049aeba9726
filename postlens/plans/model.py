"""Train, save and evaluate the emoji predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import model as M
from postlens.plans.common import posts
from postlens.session import scratch_dir, scratch_root


def emoji_predictor(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Held-out predictions of the emoji predictor; the model is saved and accuracy is reported."""
    scratch_root(spark)
    train, held = M.split_holdout(M.labelled_posts(posts(spark, folder, "text")).checkpoint())
    path = model_path or scratch_dir(spark, "emoji_predictor")
    M.fit(train, path)
    predictions = M.predict(spark, path, held).checkpoint()
    acc, base = M.accuracy(predictions, train)
    print(f"emoji predictor: held-out accuracy {acc:.4f}, most-frequent-label baseline {base:.4f}; model at {path}")
    return predictions
