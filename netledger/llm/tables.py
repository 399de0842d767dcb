"""Read the tables in a corpus directory, each stored as ``<name>.parquet``.

========== =====================================
documents  doc_id, text, lang, source, n_chars
labels     doc_id, quality and toxic, each 0 or 1
benchmark  item_id, text
embeddings vec_id, embedding, label
========== =====================================
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.sources.tables import table_path

# For each label, the number of folds and the index of the fold held out from training.
HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (5, 0)}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(label: str) -> Column:
    """Return whether the row's ``doc_id`` is in the held-out evaluation fold for ``label``."""
    n_folds, held_out_fold = HELD_OUT_FOLDS[label]
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
        == held_out_fold
    )


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the training split."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(label)).select(
        "doc_id", F.col(label).alias("label")
    )


def read_domain_labels(
    spark: SparkSession, data_dir: str, documents: DataFrame, label_column: str
) -> DataFrame:
    """Return ``doc_id`` and ``label_column`` as ``label`` for manually reviewed documents (those in ``labels``)."""
    reviewed_ids = read_corpus_table(spark, data_dir, "labels").select("doc_id")
    return documents.select("doc_id", F.col(label_column).alias("label")).join(
        reviewed_ids, "doc_id", "left_semi"
    )
