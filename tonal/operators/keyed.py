"""Keyed tables: the latest row per key of an append-only log.

The processed topic is an upsert log keyed by comment id. Its table form keeps, per id, the whole
message with the greatest ``(partition, offset)``; fields are never mixed across messages.
``max_by`` is an ordinary aggregate, so it is partially aggregated before the shuffle and a hot
id (one re-sent many times) costs one partial row per task.

``KeyedTable`` persists such a table merge-on-read: a merge writes only its own rows, reduced to
the latest per key, as the next numbered delta, so its cost is the batch, not the table. Reading
takes the latest row per key over the newest compacted base and the deltas after it; every
``compact_every`` merges that view is written as a new base, so a read never scans more than that
many deltas. A rerun over the same rows leaves the same content, and an older message can never
replace a newer one. Folders count only once their ``_SUCCESS`` marker exists, so a merge cut
short by a lost job is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def latest_by_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    values = [c for c in columns + order if c not in key]
    values = list(dict.fromkeys(values))
    pick = F.max_by(F.struct(*values), F.struct(*order))
    return df.groupBy(*key).agg(pick.alias("__row")).select(*key, *[F.col(f"__row.{c}").alias(c) for c in values])


class KeyedTable:
    """A keyed table under ``path``: ``delta=<n>`` folders of merged rows, ``base=<n>`` compactions."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], order: list[str], compact_every: int = 10):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.compact_every = compact_every

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, kind: str) -> list[int]:
        p, fs = self._fs()
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(f"{kind}="):
                if fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(name.split("=", 1)[1]))
        return sorted(out)

    def _folder(self, kind: str, n: int) -> str:
        return f"{self.path}/{kind}={n:08d}"

    def versions(self) -> list[int]:
        """Numbers of the committed merges."""
        return self._committed("delta")

    def _view(self, upto: int | None = None) -> DataFrame | None:
        bases = [b for b in self._committed("base") if upto is None or b <= upto]
        since = bases[-1] if bases else 0
        parts = [self._folder("base", since)] if bases else []
        parts += [self._folder("delta", d) for d in self.versions() if d > since and (upto is None or d <= upto)]
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        if len(parts) == 1:
            # A single delta or base already holds one row per key.
            return rows
        return latest_by_key(rows, self.key, self.order, rows.columns)

    def read(self) -> DataFrame | None:
        return self._view()

    def merge(self, updates: DataFrame) -> DataFrame:
        """Insert new keys, replace existing ones by the later row; returns the table after it."""
        nxt = (self.versions() or [0])[-1] + 1
        latest_by_key(updates, self.key, self.order, updates.columns).write.mode("overwrite").parquet(
            self._folder("delta", nxt)
        )
        if self.compact_every and nxt % self.compact_every == 0:
            self._view(upto=nxt).write.mode("overwrite").parquet(self._folder("base", nxt))
        return self.read()
