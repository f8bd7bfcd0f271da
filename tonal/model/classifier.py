"""A sentiment classifier learned from soft weak labels.

The label of a comment is the lexicon score in [0, 1], not a class. Binary cross-entropy against
a soft label ``y`` equals the weighted log-loss of two rows, class 1 with weight ``y`` and class 0
with weight ``1 - y``, so MLlib's ``LogisticRegression`` with ``weightCol`` minimises exactly that
loss, fully distributed. Features are hashed unigrams and bigrams of the cleaned tokens.

A fixed tenth of comment ids (a hash of the id) is held out, so every copy of a re-sent comment
falls on the same side. Models are saved as MLlib pipelines and recorded in a versions table
(``run, kind, step, loss, timestamp, path, holdout``), from which scorers pick the version to load.
``holdout`` is the rule that told the held-out comments, so that any process can evaluate a version as
its training did.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import shared_path

NUM_FEATURES = 1 << 16
HOLDOUT_BUCKETS = 10
HOLDOUT_RULE = f"pmod(xxhash64(id), {HOLDOUT_BUCKETS}L) = 0"
EPS = 1e-7


def is_holdout(id_col: str = "id") -> Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(HOLDOUT_BUCKETS)) == 0


def cross_entropy(p: Column, y: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1.0 - EPS))
    return -(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))


def training_examples(trainable: DataFrame) -> DataFrame:
    """Tokens of ``cleaned`` split on single spaces, paired with the untouched soft label."""
    return trainable.select(
        "partition", "offset", "id", F.split("cleaned", " ").alias("tokens"), F.col("sentiment").alias("label")
    )


def _feature_steps() -> PipelineModel:
    """From ``cleaned`` to ``__features``; nothing here is learned."""
    return PipelineModel([
        SQLTransformer(statement="SELECT *, split(cleaned, ' ') AS __tokens FROM __THIS__"),
        NGram(n=2, inputCol="__tokens", outputCol="__bigrams"),
        SQLTransformer(statement="SELECT *, concat(__tokens, __bigrams) AS __terms FROM __THIS__"),
        HashingTF(inputCol="__terms", outputCol="__features", numFeatures=NUM_FEATURES),
    ])


def soft_label_rows(examples: DataFrame, label: str = "sentiment") -> DataFrame:
    """Each example twice: class 1 weighted by the label, class 0 by its complement."""
    pos = examples.select("__features", F.lit(1.0).alias("__class"), F.col(label).alias("__weight"))
    neg = examples.select(
        "__features", F.lit(0.0).alias("__class"), (F.lit(1.0) - F.col(label)).alias("__weight")
    )
    return pos.unionByName(neg).where(F.col("__weight") > 0)


def fit(examples: DataFrame, reg_param: float = 1e-4, max_iter: int = 50) -> PipelineModel:
    """A model of texts, learned from the ``__features`` and ``sentiment`` of examples."""
    regression = LogisticRegression(
        featuresCol="__features",
        labelCol="__class",
        weightCol="__weight",
        predictionCol="__prediction",
        probabilityCol="__probability",
        rawPredictionCol="__raw",
        regParam=reg_param,
        maxIter=max_iter,
        standardization=False,
    )
    return PipelineModel([*_feature_steps().stages, regression.fit(soft_label_rows(examples))])


def score(model: PipelineModel, df: DataFrame, out: str = "probability") -> DataFrame:
    """Add the probability of positive; ``df`` needs the column that the model starts from. Row-local, so it also
    runs on streaming DataFrames."""
    cols = df.columns
    scored = model.transform(df)
    return scored.select(*cols, vector_to_array(F.col("__probability"))[1].alias(out))


@dataclass(frozen=True)
class TrainingResult:
    model_path: str
    train_rows: int
    holdout_rows: int
    holdout_loss: float
    baseline_loss: float


def train_and_save(trainable: DataFrame, store: str, reg_param: float = 1e-4, max_iter: int = 50) -> TrainingResult:
    """Fit on the training side, measure on the held-out side, save, and record a version."""
    spark = trainable.sparkSession
    # Fitting passes over the rows several times; decode and hash them once (spilling to disk if large).
    data = (
        _feature_steps()
        .transform(trainable.select("id", "cleaned", "sentiment"))
        .select("sentiment", is_holdout("id").alias("__holdout"), "__features")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    train = data.where(~F.col("__holdout"))
    held = data.where(F.col("__holdout"))
    model = fit(train, reg_param, max_iter)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("sentiment").alias("mean")).first()
    mean_label = float(stats["mean"]) if stats["mean"] is not None else 0.5
    evaluated = score(PipelineModel(model.stages[-1:]), held).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(cross_entropy(F.col("probability"), F.col("sentiment"))).alias("loss"),
        F.avg(cross_entropy(F.lit(mean_label), F.col("sentiment"))).alias("baseline"),
    ).first()
    stamp = int(time.time())
    run = uuid.uuid4().hex
    path = f"{store.rstrip('/')}/models/{run}"
    model.write().save(path)
    result = TrainingResult(
        model_path=path,
        train_rows=int(stats["n"]),
        holdout_rows=int(evaluated["n"]),
        holdout_loss=float(evaluated["loss"]) if evaluated["loss"] is not None else float("nan"),
        baseline_loss=float(evaluated["baseline"]) if evaluated["baseline"] is not None else float("nan"),
    )
    record_version(spark, store, "best", result.train_rows, result.holdout_loss, stamp, path, run, HOLDOUT_RULE)
    data.unpersist()
    return result


VERSION_COLUMNS = "run STRING, kind STRING, step BIGINT, loss DOUBLE, timestamp BIGINT, path STRING, holdout STRING"


def record_version(
    spark: SparkSession, store: str, kind: str, step: int, loss: float | None, stamp: int, path: str, run: str = "", holdout: str | None = None
) -> None:
    row = spark.createDataFrame([(run, kind, int(step), loss, int(stamp), path, holdout)], VERSION_COLUMNS)
    row.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/versions")


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """The versions saved in a store, none if nothing was saved there yet."""
    path, files = shared_path(spark, f"{store.rstrip('/')}/versions")
    if not files.exists(path):
        return spark.createDataFrame([], VERSION_COLUMNS)
    return spark.read.schema(VERSION_COLUMNS).parquet(f"{store.rstrip('/')}/versions")


def evaluate(model: PipelineModel, trainable: DataFrame, holdout: str | None) -> DataFrame:
    """How well the scores match the weak labels, by subreddit and by side of the hold-out rule.

    A version without a rule has no held-out comments. ``loss`` is the mean cross-entropy.
    """
    held_out = F.coalesce(F.expr(holdout), F.lit(False)) if holdout else F.lit(False)
    scored = score(model, trainable.select("subreddit", held_out.alias("held_out"), "cleaned", "sentiment"))
    labelled, found = F.col("sentiment") >= 0.5, F.col("probability") >= 0.5
    return scored.groupBy("subreddit", "held_out").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(labelled).alias("labelled_positive"),
        F.count_if(found).alias("scored_positive"),
        F.count_if(labelled == found).alias("agreeing"),
        F.avg(cross_entropy(F.col("probability"), F.col("sentiment"))).alias("loss"),
    )


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
