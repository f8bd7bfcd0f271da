"""Which saved classifier version to score with.

A training run saves ``latest`` every few steps, ``best`` on a strictly lower loss and ``final``
when it stops idle. Each save of a kind replaces the previous one of that kind, so the current
one is the save with the greatest step (ties: greatest save id). Scorers prefer the current best,
then the current latest, then the final save; a final save has no loss and is still usable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, functions as F

PREFERENCE = ("best", "latest", "final")


def _current(kind: str, order: Column) -> Column:
    is_kind = F.col("kind") == kind
    chosen = F.struct("kind", "step", "path", "loss")
    return F.max_by(F.when(is_kind, chosen), F.when(is_kind, order))


def choose_versions(checkpoints: DataFrame, run: str = "run_id", tiebreak: str = "save_id") -> DataFrame:
    """One row per run: ``run_id, kind, step, path, loss`` of the version to load."""
    order = F.struct("step", tiebreak)
    picks = checkpoints.groupBy(run).agg(*[_current(k, order).alias(k) for k in PREFERENCE])
    chosen = F.coalesce(*[F.col(k) for k in PREFERENCE])
    return picks.select(run, chosen.alias("c")).where(F.col("c").isNotNull()).select(
        run, "c.kind", "c.step", "c.path", "c.loss"
    )


def choose_one(versions: DataFrame) -> Row:
    """The version to load from a store's table of versions: that of its last training run.

    The row has all columns of the table.
    """
    last = versions.orderBy(F.desc("timestamp"), F.desc("run")).first()
    if last is None:
        raise LookupError("no saved model version")
    of_run = versions.where(F.col("run") == last["run"])
    picked = choose_versions(of_run, run="run", tiebreak="timestamp").first()
    if picked is None:
        raise LookupError("no usable model version")
    return of_run.where((F.col("path") == picked["path"]) & (F.col("kind") == picked["kind"])).orderBy(F.desc("timestamp")).first()
