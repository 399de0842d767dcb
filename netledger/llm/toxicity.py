"""Score documents for toxicity after reversing the obfuscation used to evade word blocklists.

The deobfuscated text is scored by a noisy-OR model over learnt cues (word and stem features), each
of which independently makes a text toxic with its own probability. A single insult therefore counts
as much in a long text as in a short one. A word or stem with a high term frequency yields a second
cue, which handles terms that also appear occasionally in non-toxic texts. Scoring reads each full
text once and requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import to_list_array, map_batches, map_texts
from netledger.llm.deobfuscation import fit_character_model, make_deobfuscator
from netledger.llm.learning import sample_labelled_documents
from netledger.llm.words import ALPHANUMERIC, TokenizedBatch
from netledger.storage import Scratch

MAX_SCORE = 0.5

_STEM_BYTE_LENGTHS = range(4, 9)
# A word or stem is dense in a text if it occurs at least once per this many words.
_DENSE_WORDS = 180
# Pseudo-count of non-toxic texts added to each cue, which shrinks spurious cues towards zero.
_SHRINKAGE = 3.0
_EM_STEPS = 200


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (row index, feature) pairs, limited to the terms of the ``vocabulary`` features if given.

    A feature is the hash of a term (a word, or the stem of a longer word) followed by a density bit.
    """
    words = TokenizedBatch(texts, ALPHANUMERIC)
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = words.hashes()

    def build_occurrences(hashes: np.ndarray) -> pa.Table:
        terms = hashes.view(np.int64) >> 1
        mask = hashes != word_hashes
        if vocabulary is not None:
            mask &= pc.is_in(terms, pa.array(vocabulary >> 1)).to_numpy(
                zero_copy_only=False
            )
        return pa.table({"row": word_rows[mask], "form": terms[mask]})

    occurrences = pa.concat_tables(
        map(build_occurrences, [~word_hashes, *map(words.hashes, _STEM_BYTE_LENGTHS)])
    )
    term_counts = occurrences.group_by(["row", "form"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rows, terms, counts = (
        term_counts[name].to_numpy() for name in ("row", "form", "count_all")
    )
    is_dense = counts * _DENSE_WORDS >= words.counts[rows]
    return np.append(rows, rows[is_dense]), np.append(
        terms << 1, terms[is_dense] << 1 | 1
    )


def _find_cues(texts: pa.Array, cues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, cue index) pairs for the cues found in ``texts``."""
    rows, features = _extract_features(texts, cues)
    indexes = pc.index_in(features, pa.array(cues)).fill_null(-1).to_numpy()
    return np.divmod(
        np.sort((rows * len(cues) + indexes)[indexes >= 0]), max(len(cues), 1)
    )


def _deobfuscate_texts(texts: pa.Array, character_costs: Broadcast) -> pa.Array:
    return pa.array(
        map(make_deobfuscator(character_costs.value), texts.to_pylist()), pa.string()
    )


class ToxicityModel(NamedTuple):
    """A noisy-OR toxicity classifier with a character model for deobfuscation.

    ``strengths`` holds the probability for each of the ``cues``; ``leak`` is the score of a text with no cues.
    """

    character_costs: Broadcast
    cues: np.ndarray
    strengths: np.ndarray
    leak: float

    def restore(self, text: Column) -> Column:
        """Return the lowercased, deobfuscated text used for scoring. Null becomes an empty string."""
        return map_texts(
            text,
            lambda texts: _deobfuscate_texts(texts, self.character_costs),
            "string",
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null or empty text is scored as having no cues."""

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, cue_indexes = _find_cues(
                _deobfuscate_texts(texts, self.character_costs), self.cues
            )
            return pa.array(
                _noisy_or(rows, self.strengths[cue_indexes], self.leak, len(texts))
            )

        return map_texts(text, score_batch, "double")


def _noisy_or(
    rows: np.ndarray, strengths: np.ndarray, leak: float, n_rows: int
) -> np.ndarray:
    return -np.expm1(np.log1p(-leak) + np.bincount(rows, np.log1p(-strengths), n_rows))


def _select_candidate_cues(
    examples: DataFrame, base_rate: float, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most predictive of toxicity and their document frequencies."""

    def count_features(batch: pa.RecordBatch) -> dict:
        rows, occurrences = _extract_features(batch["text"])
        features, codes, counts = np.unique(
            occurrences, return_inverse=True, return_counts=True
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
        return {
            "cue": features,
            "n": counts,
            "n_toxic": np.bincount(codes[is_toxic], None, len(features)),
        }

    counts = map_batches(examples, count_features, "cue long, n long, n_toxic long")
    totals = counts.groupBy("cue").agg(
        F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")
    )
    precision = F.col("n_toxic") / (F.col("n") + _SHRINKAGE)
    significance = (precision - base_rate) * F.sqrt("n")
    top_cues = (
        totals.filter(precision > MAX_SCORE)
        .orderBy(significance.desc(), "cue")
        .limit(max_cues)
        .collect()
    )
    return np.array([row.cue for row in top_cues], np.int64), np.array(
        [row.n for row in top_cues], float
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_cues: int = 4000,
) -> ToxicityModel:
    """Fit a model from ``labels``, where ``label`` is 1 for a toxic ``doc_id`` and 0 for a non-toxic one.

    The character model is fitted on all documents. At most ``max_cues`` cues are learnt from the full
    text of at most ``max_examples`` labelled documents by expectation-maximisation, which distributes
    responsibility for each toxic text among its cues. Without toxic examples every score is 0.
    """
    spark = documents.sparkSession
    model = ToxicityModel(
        spark.sparkContext.broadcast(fit_character_model(documents)),
        np.empty(0),
        np.empty(0),
        0.0,
    )
    with Scratch(spark) as scratch:
        sample = sample_labelled_documents(documents, labels, max_examples)
        examples = scratch.stage(
            sample.select(
                model.restore(sample.text).alias("text"), F.expr("label = 1 AS toxic")
            )
        )
        n_examples, n_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        cues, doc_freqs = _select_candidate_cues(
            examples, n_toxic / max(n_examples, 1), max_cues
        )

        def list_cues(batch: pa.RecordBatch) -> dict:
            rows, cue_indexes = _find_cues(batch["text"], cues)
            return {
                "cues": to_list_array(
                    cue_indexes, np.bincount(rows, minlength=len(batch))
                )
            }

        cue_lists = sorted(
            row.cues
            for row in map_batches(
                examples.filter("toxic"), list_cues, "cues array<long>"
            ).collect()
        )

    rows = np.repeat(np.arange(n_toxic), [len(cue_list) for cue_list in cue_lists])
    cue_indexes = np.array(
        [cue for cue_list in cue_lists for cue in cue_list], np.int64
    )
    strengths, leak = np.full(len(cues), 0.1), 0.1
    for _ in range(_EM_STEPS):
        inverse_scores = 1 / _noisy_or(rows, strengths[cue_indexes], leak, n_toxic)
        strengths = (
            strengths
            * np.bincount(cue_indexes, inverse_scores[rows], len(cues))
            / (doc_freqs + _SHRINKAGE)
        )
        leak *= inverse_scores.sum() / (n_examples + 1)
    return model._replace(cues=cues, strengths=strengths, leak=leak)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return the rows scoring below ``max_score``, unchanged. Rows are scored independently, so duplicates remain."""
    return documents.filter(model.score(F.col("text")) < max_score)
