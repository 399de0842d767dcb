"""Helpers for building small test corpora. All texts, names, numbers and credentials in these tests are synthetic."""

import random

from tests.support.tables import collect_rows

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa ze".split()
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "bucket candidates component count digest document draw epoch group kept key label membership n_tokens new node "
    "old pos rate row score shingle spans tokenizer window"
).split()


def generate_text(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def create_documents_df(spark, texts, n_partitions: int = 3):
    """Create a documents DataFrame from texts or (id, text) pairs, with extra columns to test name collisions."""
    pairs = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in pairs
    ]
    extra_columns = (f"'extra' AS `{name}`" for name in (*CLASHING_COLUMNS, "a.b"))
    return (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .coalesce(n_partitions)
        .selectExpr("*", *extra_columns)
    )


def create_labels_df(spark, labels, label_type: str = "int"):
    return spark.createDataFrame(
        list(enumerate(labels)), f"doc_id long, label {label_type}"
    ).coalesce(1)


def collect_by_doc_id(df, column) -> dict:
    return dict(df.select("doc_id", column).collect())


def collect_sorted_doc_ids(df) -> list:
    return sorted(
        (doc_id for (doc_id,) in collect_rows(df.select("doc_id"))),
        key=lambda x: (x is None, x),
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels
