"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask and mix.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
Every stage except the last preserves the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from netledger.llm.decontamination import drop_contaminated
from netledger.llm.domains import fit_domain_model
from netledger.llm.mixing import mix_documents
from netledger.llm.near_duplicates import drop_near_duplicates
from netledger.llm.quality import fit_quality_model, filter_by_quality
from netledger.llm.secret_scan import mask_secrets
from netledger.llm.tables import (
    read_domain_labels,
    read_corpus_table,
    read_training_labels,
)
from netledger.storage import Scratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including all with null or empty text."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the lowest id. Documents with no words are all kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No documents are dropped."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the input token count, upweighting low-resource languages. Repeats are numbered in ``epoch``."""
    return mix_documents(
        docs, fit_domain_model(docs, read_domain_labels(spark, sf_dir, docs, "lang"))
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with Scratch(spark) as scratch:
        for _, stage_fn in intermediate_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
            scratch.keep_only(docs)
        return stage(final_stage_fn(spark, docs, sf_dir))
