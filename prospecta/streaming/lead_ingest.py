"""The four lead feeds ingested as streams into one conformed lead table.

Each feed is a file stream with its declared schema; the four are unioned,
redeliveries are dropped by (source_table, record_id) with streaming
de-duplication state, and rows are appended through the Parquet file sink,
whose commit log makes the append exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.session import run_dir
from prospecta.streaming.state import read_stream

FEEDS = {
    "I": ("inbound_calls", "call_id", "fentradacampana", "bi_campana"),
    "O": ("outbound_calls", "call_id", "ct_visita", "bi_campana"),
    "8": ("contact_centre_calls", "call_id", "fentradacampana", "scampanacreacionprospecto"),
    "J": ("web_forms", "form_id", "fentradacampana", "descrct"),
}


def conformed_stream(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for tag, (table, key, entry, campaign) in FEEDS.items():
        s = read_stream(spark, root, table)
        parts.append(s.select(F.lit(tag).alias("source_table"), F.col(key).alias("record_id"),
                              F.col(entry).alias("dh_campaign_entry"),
                              F.col(campaign).alias("campaign_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["source_table", "record_id"])


def run_lead_ingest(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Append the feeds available now to the lead table under ``folder``."""
    query = (conformed_stream(spark, root).writeStream.format("parquet")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .option("path", f"{folder}/leads")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{folder}/leads")


def streaming_lead_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Conformed leads after consuming the whole feeds."""
    return run_lead_ingest(spark, root, run_dir(spark, "stream_leads"))
