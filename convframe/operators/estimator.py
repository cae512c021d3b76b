"""The classifier as a ``pyspark.ml`` Estimator and Model.

``ImageClassifier().fit(df)`` trains on ``(image_id, label, pixels)`` rows
with the data-parallel trainer and returns an ``ImageClassifierModel``,
whose ``transform`` appends ``prediction`` (class probabilities) and
``predicted_class`` with the broadcast-weights scoring operator.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.sql import DataFrame

from convframe.operators.scoring import score
from convframe.operators.training import TrainConfig, Trainer
from convframe.sources import models as M


class _ClassifierParams(Params):
    epochs = Param(Params._dummy(), "epochs", "passes over the training rows", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "rows per global batch", TypeConverters.toInt)
    numWorkers = Param(Params._dummy(), "numWorkers", "shards, one per worker", TypeConverters.toInt)
    mode = Param(Params._dummy(), "mode", "'average' or 'sync'", TypeConverters.toString)
    seed = Param(Params._dummy(), "seed", "initialisation seed", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam learning rate", TypeConverters.toFloat)
    inputCol = Param(Params._dummy(), "inputCol", "flat pixel column", TypeConverters.toString)
    outDir = Param(Params._dummy(), "outDir", "folder for checkpoints and step logs", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(epochs=10, batchSize=32, numWorkers=2, mode="average", seed=7, learningRate=0.001,
                         inputCol="pixels")


class ImageClassifier(Estimator, _ClassifierParams):
    @keyword_only
    def __init__(self, *, epochs=10, batchSize=32, numWorkers=2, mode="average", seed=7, learningRate=0.001,
                 inputCol="pixels", outDir=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "ImageClassifierModel":
        cfg = TrainConfig(
            epochs=self.getOrDefault("epochs"), batch_size=self.getOrDefault("batchSize"),
            num_workers=self.getOrDefault("numWorkers"), mode=self.getOrDefault("mode"),
            seed=self.getOrDefault("seed"), learning_rate=self.getOrDefault("learningRate"),
        )
        col = self.getOrDefault("inputCol")
        train = df.select("image_id", "label", df[col].alias("pixels"))
        out = self.getOrDefault("outDir") if self.isDefined("outDir") else None
        res = Trainer(df.sparkSession, cfg, out).fit(train)
        model = ImageClassifierModel(M.Model(0, cfg.spec, res.params), res.history)
        model._set(inputCol=col)
        return model


class ImageClassifierModel(Model, _ClassifierParams):
    def __init__(self, model: M.Model | None = None, history: list | None = None):
        super().__init__()
        self.model = model
        self.history = history or []

    def _transform(self, df: DataFrame) -> DataFrame:
        col = self.getOrDefault("inputCol")
        keep = [c for c in df.columns if c != col]
        src = df.withColumn(col, df[col].cast("array<float>"))
        return score(src, self.model, col, keep=keep)

    def save_tables(self, out_dir: str, **kwargs) -> None:
        """Write the weights table and registry row (see ``convframe.sources.models.save_model``)."""
        M.save_model(_active(), self.model, out_dir, **kwargs)

    @classmethod
    def load_tables(cls, spark, out_dir: str, model_id: int) -> "ImageClassifierModel":
        registry, weights = M.read_saved(spark, out_dir)
        return cls(M.load_model_tables(registry, weights, model_id))


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


__all__ = ["ImageClassifier", "ImageClassifierModel"]
