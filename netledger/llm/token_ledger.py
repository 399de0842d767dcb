"""Incrementally maintain token totals by source, language and tokenizer version without double counting.

Each batch of changes becomes signed entries: an insert adds a document's count, a delete reverses
its existing entries, and an update does both. The batch's sums are added to the previous totals.
Entries and totals are published together under the batch id by a single rename, so commits are
atomic and idempotent. Only one writer may commit at a time.
"""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.storage import Scratch, join_path, list_names, write_and_read, write_once

DIMENSIONS = ["source", "lang", "tokenizer"]
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)
_ENTRIES_SCHEMA = f"doc_id long, {_TOTALS_SCHEMA}"


def _compute_net_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the signed entries by ``keys``, dropping groups that net to zero."""
    sums = entries.groupBy(*keys).agg(
        F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    return sums.filter("n_documents <> 0 OR n_tokens <> 0")


class TokenLedger:
    """A ledger of token counts, stored in a directory that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def _commits(self) -> list[str]:
        """List the commit directories, named ``<number>-<batch id>``, in commit order."""
        return sorted(
            name for name in list_names(self._spark, self._folder) if name[0].isdigit()
        )

    def _read(self, commits: list[str], table: str, schema: str) -> DataFrame:
        paths = [join_path(self._folder, commit, table) for commit in commits]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else self._empty(schema)
        )

    def _empty(self, schema: str) -> DataFrame:
        return self._spark.createDataFrame([], schema).limit(0)

    def batch_ids(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        return [unquote(commit.partition("-")[2]) for commit in self._commits()]

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per source, language and tokenizer. Null is a valid group key."""
        return self._read(self._commits()[-1:], "totals", _TOTALS_SCHEMA)

    def rollup(self) -> DataFrame:
        """Return the totals with per-source and per-language subtotals and grand totals, identified by ``level``.

        Counts are never summed across tokenizers.
        """
        grouping_sets = [
            DIMENSIONS,
            ["source", "tokenizer"],
            ["lang", "tokenizer"],
            ["tokenizer"],
        ]
        level = F.lit(["source_and_lang", "source", "lang", "all"])[
            2 * F.grouping("source") + F.grouping("lang")
        ]
        sums = (F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(level.alias("level"), *sums)
        )

    def _signed_entries(self, changes: DataFrame, commits: list[str]) -> DataFrame:
        """Convert changes to signed ledger entries. A change with a null tokenizer is a delete."""
        deletes = changes.filter("tokenizer IS NULL").select("doc_id")
        upserts = changes.filter("tokenizer IS NOT NULL")
        # Ids usually increase over time, so this filter lets a batch of new documents skip nearly all history files.
        in_id_range = F.col("doc_id").between(
            *changes.agg(F.min("doc_id"), F.max("doc_id")).first()
        )
        history = (
            self._read(commits, "entries", _ENTRIES_SCHEMA)
            .filter(in_id_range)
            .alias("held")
        )
        same_key = F.expr(
            "held.doc_id = change.doc_id AND held.tokenizer = coalesce(change.tokenizer, held.tokenizer)"
        )
        reversals = history.join(
            changes.alias("change"), same_key, "left_semi"
        ).withColumns(
            {"n_documents": -F.col("n_documents"), "n_tokens": -F.col("n_tokens")}
        )
        deduplicated = (
            upserts.filter("doc_id IS NOT NULL")
            .groupBy("doc_id", "tokenizer")
            .agg(F.max(F.struct("n_tokens", "source", "lang")).alias("greatest"))
            .select("doc_id", "tokenizer", "greatest.*")
            .join(deletes, "doc_id", "left_anti")
        )
        additions = deduplicated.unionByName(
            upserts.filter("doc_id IS NULL")
        ).withColumn("n_documents", F.lit(1))
        return _compute_net_totals(
            additions.unionByName(reversals), "doc_id", *DIMENSIONS
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Apply a batch unless its id is already committed, and return whether this call applied it.

        ``counts`` holds the documents to upsert, with ``doc_id``, ``source``, ``lang``, ``tokenizer``
        and ``n_tokens``. A null ``n_tokens`` becomes 0 and a null ``tokenizer`` becomes ``''``.
        ``deleted`` holds the ``doc_id`` of documents to remove for all tokenizers; unknown ids are ignored.

        Within a batch, deletes take precedence over upserts, and duplicate upserts resolve to the
        highest count. Rows with a null id are always inserted and can never be updated.
        """
        if batch_id in self.batch_ids():
            return False
        commits, changes = self._commits(), self._empty(_ENTRIES_SCHEMA).drop(
            "n_documents"
        )
        if counts is not None:
            changes = changes.unionByName(
                counts.select(changes.columns).fillna({"tokenizer": "", "n_tokens": 0})
            )
        if deleted is not None:
            changes = changes.unionByName(
                deleted.select("doc_id"), allowMissingColumns=True
            )

        def write(staging_dir: str) -> None:
            with Scratch(self._spark) as scratch:
                entries = self._signed_entries(
                    scratch.stage(changes), commits
                ).sortWithinPartitions("doc_id")
                entries = write_and_read(entries, join_path(staging_dir, "entries"))
            totals = self._read(commits[-1:], "totals", _TOTALS_SCHEMA).unionByName(
                entries.drop("doc_id")
            )
            _compute_net_totals(totals, *DIMENSIONS).write.parquet(
                join_path(staging_dir, "totals")
            )

        return write_once(
            self._spark,
            join_path(self._folder, f"{len(commits):09d}-{quote(batch_id, safe='')}"),
            write,
        )
