"""Loading: materialisation, high-water marks, upsert, schema sync, audit.

Parquet has no transactional MERGE, so every load computes the next state
of a table as a DataFrame and writes it to a new location; a path that is
being read is never overwritten. A table is a folder of versions; the
newest complete one (marked by Spark's ``_SUCCESS`` file) is current.
"""

from __future__ import annotations

import datetime as _dt
import getpass
import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prospecta.session import run_dir

FLOOR_MARK = _dt.datetime(1900, 1, 1)


class DuplicateKeys(ValueError):
    """A frame that must be unique on its keys is not."""


def materialise(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage: later consumers read files that survive the
    loss of any executor, and the plan is computed once however many jobs
    reuse it.
    """
    path = f"{run_dir(spark, name)}/data"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Raise ``DuplicateKeys`` when two rows of ``df`` share ``keys``."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeys(f"{what}: key {keys} repeated, e.g. {dup[0].asDict()}")


def assert_key(df: DataFrame, key: str, what: str) -> None:
    """Raise ``DuplicateKeys`` when ``key`` is NULL in a row of ``df`` or repeated."""
    bad = df.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull()).limit(1).collect()
    if bad:
        raise DuplicateKeys(f"{what}: {key} is {'missing' if bad[0][key] is None else 'repeated'}, e.g. {bad[0].asDict()}")


def high_water_mark(column: str, floor=FLOOR_MARK) -> Column:
    """Aggregate: maximum of ``column``, or ``floor`` over an empty frame."""
    return F.coalesce(F.max(column), F.lit(floor).cast("timestamp_ntz"))


def newer_than_mark(source: DataFrame, target: DataFrame, column: str,
                    target_column: str | None = None, floor=FLOOR_MARK,
                    look_back: _dt.timedelta | None = None) -> DataFrame:
    """Rows of ``source`` with ``column`` strictly above the target's mark or,
    with ``look_back``, at most that much older than it: a margin, its end
    included, in which ties and late rows are read again.

    The mark is one row, so it is broadcast and the filter runs map-side
    without shuffling ``source``. Rows with a NULL time are never selected.
    """
    mark = target.agg(high_water_mark(target_column or column, floor).alias("_mark"))
    newer = F.col(column) > F.col("_mark") if look_back is None else F.col(column) >= F.col("_mark") - F.lit(look_back)
    return (source.crossJoin(F.broadcast(mark))
                  .where(newer)
                  .drop("_mark"))


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str],
                 check_delta: bool = True) -> DataFrame:
    """Next state of ``target`` after merging ``delta`` on ``keys``.

    Matched rows are replaced whole, new rows inserted, nothing deleted.
    A delta holding two different rows for one key is rejected first, so
    the merge is deterministic and merging the same delta twice gives the
    same result. Exact copies in the delta count once. A caller that has made
    sure that no key repeats passes False for ``check_delta`` and saves a
    shuffle of the whole delta.
    """
    if check_delta:
        delta = delta.distinct()
        assert_unique(delta, keys, "merge delta")
    delta = delta.select(*target.columns) if set(delta.columns) == set(target.columns) else delta
    # NULL keys match each other, so merging a delta again changes nothing.
    changed = delta.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    kept = target.join(changed, same, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def sync_schema(target: DataFrame, schema: StructType) -> DataFrame:
    """Align ``target`` to ``schema``: new columns are added as typed NULLs,
    removed ones dropped, changed types cast (strictly, so a value that does
    not fit fails the load rather than turning NULL)."""
    cols = []
    for f in schema.fields:
        if f.name in target.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return target.select(*cols)


def with_audit_columns(df: DataFrame, started_at=None, user: str | None = None) -> DataFrame:
    """Appends ``int_cre_ts``, ``int_tec_chg_from_ts`` (the run's start
    instant) and ``int_cre_usr`` (the running user).

    The instant is fixed once on the driver and passed as a literal, so
    every row, partition and retry gets the same value.
    """
    started_at = started_at or _dt.datetime.now(_dt.timezone.utc)
    user = user or current_user()
    ts = F.lit(started_at).cast("timestamp")
    return df.withColumns({"int_cre_ts": ts, "int_tec_chg_from_ts": ts,
                           "int_cre_usr": F.lit(user)})


def digest_of(columns: list[str]) -> Column:
    """Hash of a row's values. NULLs count by their place, which a plain hash
    of several columns would skip."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def written_with_counts(df: DataFrame, write: Callable[[DataFrame], DataFrame], columns: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """Result of ``write(df)`` with the rows written (``n_rows``) and the NULLs in
    each of ``columns``, counted while they are written."""
    seen = Observation()
    nulls = [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    written = write(df.observe(seen, F.count(F.lit(1)).alias("n_rows"), *nulls))
    return written, seen.get


def describe(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Attach column descriptions as schema metadata (``comment``); Spark
    keeps them in the Parquet footer, so they travel with the table."""
    return df.select(*[F.col(c).alias(c, metadata={"comment": columns[c]}) if c in columns else F.col(c)
                       for c in df.columns])


def current_user() -> str:
    try:
        return getpass.getuser()
    except Exception:
        return "unknown"


# ------------------------------------------------------------- tables


class VersionedTable:
    """A Parquet table stored as successive versions under one folder.

    Each write goes to a new version folder; readers take the newest one
    that completed. Replacing a table therefore never overwrites files that
    a running query may still read, and a load killed mid-write leaves the
    previous version current.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf), jvm

    def versions(self) -> list[str]:
        fs, jvm = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        done = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                    st.getPath(), "_SUCCESS")):
                done.append(name)
        return sorted(done)

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(self.path)
        return self.spark.read.parquet(f"{self.path}/{versions[-1]}")

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new current version and return it read back."""
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        path = f"{self.path}/v={stamp}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def set_description(self, text: str) -> None:
        """Store a table description next to the versions (``_DESCRIPTION``,
        ignored by readers because of the leading underscore)."""
        fs, jvm = self._fs()
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{self.path}/_DESCRIPTION"), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def description(self) -> str | None:
        fs, jvm = self._fs()
        p = jvm.org.apache.hadoop.fs.Path(f"{self.path}/_DESCRIPTION")
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return data
