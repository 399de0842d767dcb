"""Point-in-time export of both sites' data, as one document per network."""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.dates import parse_run_date
from netledger.functions.text import empty_as_null, null_as_empty, strip
from netledger.operators.combine import union_all
from netledger.operators.history import latest_snapshot
from netledger.session import run_concurrently
from netledger.sources.tables import read_table
from netledger.storage import Scratch, output_path

DEFAULT_DAYS_BACK = 7

# List name in the document -> (source table, fields of each entry).
LISTS = {
    "ports": ("public_peering", ["exchange_name", "ipaddr4", "ipaddr6", "speed"]),
    "facilities": ("private_peering", ["facility", "country", "city"]),
    "prefixes": ("prefixes", ["prefix"]),
    "peers": ("peers", ["peer"]),
    "exchanges": ("exchange_presence", ["exchange_name"]),
}


def _list_entry(fields: list[str]) -> Column:
    """Return a struct of trimmed fields (possibly all empty), or for one field its trimmed value (null if empty)."""
    if len(fields) == 1:
        return empty_as_null(strip(*fields))
    return F.struct(*(null_as_empty(strip(field)).alias(field) for field in fields))


def network_state_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_date: datetime.date | str | None = None,
) -> DataFrame:
    """Export each network's lists as of a date to JSON Lines, and return the documents read back from the output.

    Each list comes from the network's latest snapshot on or before that date, regardless of age; ``oldest_date``
    is the earliest snapshot date used. ``as_of_date`` defaults to a week before the latest stored date. Entries
    are deduplicated before aggregation, so a task holds no more data for a network than its document contains.
    """
    tables = {
        name: read_table(spark, data_dir, table) for name, (table, _) in LISTS.items()
    }
    if as_of_date is None:
        dates = union_all(df.select("snapshot_date") for df in tables.values())
        as_of_date = dates.agg(F.max("snapshot_date") - DEFAULT_DAYS_BACK).first()[0]
    as_of = F.lit(as_of_date and parse_run_date(as_of_date)).cast("date")
    path = output_path(spark, output_dir, "network_states")
    with Scratch(spark) as scratch:

        def load_entries(name: str) -> DataFrame:
            snapshot = latest_snapshot(
                tables[name].filter(F.col("snapshot_date") <= as_of), scratch
            )
            return snapshot.select(
                "asn", "snapshot_date", _list_entry(LISTS[name][1]).alias(name)
            ).distinct()

        list_aggs = (F.sort_array(F.collect_list(name)).alias(name) for name in LISTS)
        documents = (
            union_all(
                run_concurrently(spark, [partial(load_entries, name) for name in LISTS])
            )
            .groupBy("asn")
            .agg(F.min("snapshot_date").alias("oldest_date"), *list_aggs)
            .join(read_table(spark, data_dir, "networks"), "asn", "left")
            .select("asn", as_of.alias("as_of"), "net_name", "oldest_date", *LISTS)
        )
        documents.write.json(path, encoding="UTF-8")
    return spark.read.json(path, documents.schema, mode="FAILFAST")
