"""Search for secrets in files and their history, reading each content once.

Repositories hold the same content many times: in unchanged revisions, copies
and forks. So every version of a file is addressed by a digest of its content,
and a ledger remembers what each rule found in each content. A scan searches
only contents that are new, or that a new or changed rule hasn't seen, adds
them to the ledger, and then joins the findings to all versions and paths.

The ledger is a folder to which each scan adds a complete table. A scan that
stops half way leaves nothing behind that a later one would believe.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.operators.loading import VersionedTable
from prospecta.session import run_dir


@dataclass(frozen=True)
class SecretRule:
    """A pattern for one kind of secret. A match counts if ``group`` of it has
    at least ``least`` characters; shorter matches are passed over as a whole."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """Name that changes with anything that may change a finding."""
        return f"{self.kind}@{sha256(repr(self).encode()).hexdigest()[:16]}"


# Kinds in the order in which findings at one place are listed.
RULES = (
    SecretRule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("key_block", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)
SPANS = "array<struct<kind: string, start: int, end: int>>"
FOUND = pa.schema([("blob", pa.binary()), ("rules", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))])


def _searched(rules: tuple[SecretRule, ...]):
    """Function for ``mapInArrow`` that applies to each text (``blob``, ``missing``,
    ``text``) the rules whose versions it misses."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_version = {r.version: (r, re.compile(r.pattern)) for r in rules}
        for batch in batches:
            rows = []
            for blob, missing, text in zip(batch.column(0), batch.column(1), batch.column(2)):
                versions, content = missing.as_py(), text.as_py()
                spans = [{"kind": rule.kind, "start": m.start(), "end": m.end()}
                         for rule, pattern in map(by_version.__getitem__, versions) for m in pattern.finditer(content)
                         if m.end(rule.group) - m.start(rule.group) >= rule.least]
                rows.append({"blob": blob.as_py(), "rules": versions, "spans": spans})
            yield pa.RecordBatch.from_pylist(rows, FOUND)
    return search


def _known(spark: SparkSession, ledger: VersionedTable, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per content, which of ``rules`` have searched it and what they found."""
    tables = [f"{ledger.path}/{name}" for name in ledger.versions()]
    rows = spark.read.parquet(*tables) if tables else spark.createDataFrame([], f"blob binary, rules array<string>, spans {SPANS}")
    version_of = F.create_map(*[F.lit(v) for r in rules for v in (r.kind, r.version)])
    current = F.array(*[F.lit(r.version) for r in rules])
    # Findings of a rule's earlier versions stay in the ledger but no longer count.
    valid = F.filter("spans", lambda s: F.array_contains("rules", version_of[s["kind"]]))
    return (rows.where(F.arrays_overlap("rules", current)).groupBy("blob")
                .agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"),
                     F.array_distinct(F.flatten(F.collect_list(valid))).alias("spans")))


def scan_versions(files: DataFrame, ledger_path: str, rules: tuple[SecretRule, ...] = RULES, keys: tuple[str, ...] = ("path",)) -> DataFrame:
    """``keys``, ``_blob`` (digest of the content) and ``_spans`` (kind, start and
    end in characters, by start and then in the order of ``rules``) of every row.

    ``files`` has the columns ``keys``, which name a version of a file, and
    ``text``; other columns are ignored. Only contents and rules that the ledger
    in ``ledger_path`` doesn't know are searched, each content in one of its
    rows. NULL is an empty text; NULL keys are kept, and repeated rows give
    repeated results. An empty table gives no rows. Texts are searched whole.
    """
    spark, ledger = files.sparkSession, VersionedTable(files.sparkSession, ledger_path)
    # The digest and a hash of the keys tell one row of each content.
    rows = files.select(*keys, F.coalesce("text", F.lit("")).alias("text")).select(
        *keys, F.unhex(F.sha2("text", 256)).alias("_blob"), F.xxhash64(*keys).alias("_row"), "text")
    path = run_dir(spark, "secret_scan")
    rows.drop("text").write.parquet(f"{path}/versions")
    versions = spark.read.parquet(f"{path}/versions")
    wanted = F.array(*[F.lit(r.version) for r in rules])
    (versions.groupBy(F.col("_blob").alias("blob")).agg(F.min("_row").alias("_row"))
             .join(_known(spark, ledger, rules), "blob", "left")
             .select("blob", "_row", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("missing"))
             .where(F.size("missing") > 0).write.parquet(f"{path}/unseen"))
    unseen = spark.read.parquet(f"{path}/unseen")
    if not unseen.isEmpty():
        found = (rows.withColumnRenamed("_blob", "blob").join(unseen, ["blob", "_row"]).select("blob", "missing", "text")
                     .mapInArrow(_searched(rules), f"blob binary, rules array<string>, spans {SPANS}"))
        # Rows that repeat a key and its content are searched each, but noted once.
        ledger.write(found.dropDuplicates(["blob"]))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    placed = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("rank"),
                                                                  s["kind"].alias("kind"), s["end"].alias("end"))))
    (_known(spark, ledger, rules).where(F.size("spans") > 0)
        .select(F.col("blob").alias("_blob"), F.transform(placed, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("_spans"))
        .write.parquet(f"{path}/findings"))
    # As a written table, so that Spark can split the rows of a content with very many copies.
    findings = spark.read.parquet(f"{path}/findings")
    return (versions.drop("_row").join(findings, "_blob", "left")
                    .select(*keys, "_blob", F.coalesce("_spans", F.array().cast(SPANS)).alias("_spans")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts, places, and a digest of the places
    that the first three rules find."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = scan_versions(docs, f"{run_dir(spark, 'secret_ledger')}/ledger", keys=("doc_id",))
    basic = [r.kind for r in RULES[:3]]
    kinds = F.transform("_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(_listed(F.filter("_spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
                        _listed(F.col("_spans")).alias("spans"))
