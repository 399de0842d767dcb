"""Flat reports that run each operator with default settings on the full tables of a corpus directory."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.functions.arrays import evaluate_once
from netledger.llm import quality, secret_scan, toxicity
from netledger.llm.decontamination import compute_benchmark_overlap
from netledger.llm.domains import fit_domain_model
from netledger.llm.embedding_duplicates import embedding_duplicate_classes
from netledger.llm.license_scan import find_licenses
from netledger.llm.mixing import document_rates
from netledger.llm.near_duplicates import near_duplicate_classes
from netledger.llm.personal_data import find_personal_data
from netledger.llm.personal_data_labelers import PII_KINDS
from netledger.llm.tables import (
    read_domain_labels,
    is_held_out,
    read_corpus_table,
    read_training_labels,
)
from netledger.llm.token_ledger import TokenLedger
from netledger.llm.tokenizer import Tokenizer, count_tokens
from netledger.storage import output_path


def _build_span_report(
    findings: DataFrame, base_kinds: Iterable[str], is_base: Callable[[Column], Column]
) -> DataFrame:
    """Report per-kind counts and a digest of the fixed-pattern spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", is_base)
    return findings.select(
        "doc_id", evaluate_once(F.col("spans")).alias("spans")
    ).select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _build_score_report(
    documents: DataFrame, label: str, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts for the kinds that a pattern alone can confirm."""
    findings = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings,
        (kind.name for kind in PII_KINDS if kind.certain),
        lambda span: span.certain,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(
        documents, read_training_labels(spark, data_dir, "toxic")
    )
    return _build_score_report(
        documents, "toxic", model.score(F.col("text")), toxicity.MAX_SCORE
    )


def mixing_rates(
    spark: SparkSession, data_dir: str, domain_column: str = "lang"
) -> DataFrame:
    """Return document sampling rates that make each domain's share proportional to the square root of its size."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_domain_model(
        documents, read_domain_labels(spark, data_dir, documents, domain_column)
    )
    return document_rates(documents, model)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words, with a digest of the matching benchmark item IDs."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_benchmark_overlap(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts for the kinds detected by fixed patterns."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings,
        secret_scan.PATTERNS,
        lambda span: span.kind.isin(*secret_scan.PATTERNS),
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = "",
    vocabulary_file: str = "",
) -> DataFrame:
    """Commit the corpus's token counts to the token ledger as one batch and return the ledger's rollup.

    ``batch_id`` defaults to ``data_dir``, so reruns are idempotent.
    """
    ledger = TokenLedger(spark, output_path(spark, output_dir, "token_ledger"))
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        Tokenizer.from_file(vocabulary_file),
    )
    ledger.commit(batch_id or data_dir, counts)
    return ledger.rollup()


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps it."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate count within its label, its cluster, and whether deduplication keeps it."""
    return embedding_duplicate_classes(read_corpus_table(spark, data_dir, "embeddings"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's declared licenses, their most restrictive terms, and the positions of the notices."""
    return find_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether its label was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_training_labels(spark, data_dir, "quality")
    )
    return _build_score_report(
        documents, "quality", model.score(F.col("text")), quality.MIN_SCORE
    )
