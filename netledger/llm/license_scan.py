"""Find license notices anywhere in a text, using MinHash LSH for candidates and exact containment to verify them.

Templates are grouped into size classes. For each class, texts are split into sliding windows of twice its
stride with 50% overlap, so any notice up to one stride long fits entirely in a window. This gives a lower
bound on the Jaccard similarity between that window and its template, and each class uses enough bands
to keep the false negative probability at that similarity at or below ``max_miss``.

Texts are read once and never shuffled. Windows with too few template shingles to pass verification
are pruned before MinHash is computed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value
from netledger.llm.batches import to_list_array, map_batches, concat_ranges
from netledger.llm.license_templates import TEMPLATES, TERMS, LicenseTemplate
from netledger.llm.superminhash import compute_band_keys
from netledger.llm.words import ALPHANUMERIC, Shingles, TokenizedBatch, mix64

MAX_TEMPLATES = 2000
MAX_TEMPLATE_SHINGLES = 1_000_000

_MIN_STRIDE = 2
_HASH_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MatchConfig:
    """Match settings. A window must contain at least the fraction ``containment`` of a template's distinct shingles."""

    containment: Fraction = Fraction(9, 10)
    shingle_words: int = 3
    rows_per_band: int = 2
    max_miss: float = 1e-6

    def needed(self, template_size: int) -> int:
        return math.ceil(self.containment * template_size)

    def bands(self, template_size: int, stride: int) -> int:
        """Return the number of LSH bands needed for the least similar matching window to collide with the template."""
        min_overlap = self.needed(template_size)
        min_jaccard = min_overlap / (2 * stride + template_size - min_overlap)
        return math.ceil(
            math.log(self.max_miss) / math.log1p(-(min_jaccard**self.rows_per_band))
        )


class _SizeClass(NamedTuple):
    stride: int
    bands: int
    least_needed: int
    vocabulary: np.ndarray


def _minhash_bands(
    shingles: Shingles, size_class: _SizeClass, config: MatchConfig
) -> pa.ListArray:
    """Compute LSH band keys with one multiplicative hash function per signature row. Shingle sets must be non-empty."""
    seed = size_class.stride << 32
    multipliers = (
        mix64(
            np.arange(
                seed, seed + size_class.bands * config.rows_per_band, dtype=np.uint64
            )
        )
        | 1
    )
    chunk_size = _HASH_BATCH_SIZE // (len(shingles.hashes) + 1) + 1
    chunks = np.split(multipliers, range(chunk_size, len(multipliers), chunk_size))
    minhashes = np.vstack(
        [
            np.minimum.reduceat(
                chunk[:, None] * shingles.hashes, shingles.starts(), axis=1
            )
            for chunk in chunks
        ]
    )
    return to_list_array(
        compute_band_keys(minhashes.T, config.rows_per_band).ravel(),
        np.full(len(shingles.counts), size_class.bands),
    )


def _build_template_index(
    templates: Sequence[LicenseTemplate], config: MatchConfig
) -> tuple[list[_SizeClass], pa.Table]:
    """Return the size classes and a table of templates with their ``shingles`` and band ``keys``."""
    shingles = TokenizedBatch(
        pa.array([template.text for template in templates]), ALPHANUMERIC
    ).shingles(config.shingle_words)
    if (
        not 0 < len(templates) <= MAX_TEMPLATES
        or len(shingles.hashes) > MAX_TEMPLATE_SHINGLES
        or not shingles.counts.all()
    ):
        raise ValueError(
            f"Give 1 to {MAX_TEMPLATES} templates of at least {config.shingle_words} words each "
            f"and at most {MAX_TEMPLATE_SHINGLES} in all."
        )
    sets = shingles.distinct()
    strides = np.maximum(
        2 ** np.ceil(np.log2(shingles.counts)).astype(int), _MIN_STRIDE
    )
    size_classes, tables = [], []
    for stride in np.unique(strides).tolist():
        indices = np.flatnonzero(strides == stride)
        class_shingles = Shingles(
            sets.hashes[concat_ranges(sets.starts()[indices], sets.counts[indices])],
            sets.counts[indices],
        )
        sizes = class_shingles.counts.tolist()
        n_bands = max(config.bands(size, stride) for size in sizes)
        size_classes.append(
            _SizeClass(
                stride,
                n_bands,
                config.needed(min(sizes)),
                np.unique(class_shingles.hashes),
            )
        )
        columns = {
            "template": indices,
            "license": [templates[i].license for i in indices],
            "terms": [templates[i].terms for i in indices],
            "shingles": to_list_array(
                class_shingles.hashes.view(np.int64), class_shingles.counts
            ),
            "keys": _minhash_bands(class_shingles, size_classes[-1], config),
        }
        tables.append(pa.table(columns))
    return size_classes, pa.concat_tables(tables)


def _candidate_windows(
    shingles: Shingles, hits: np.ndarray, size_class: _SizeClass
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each window with enough ``hits`` (indices of shingles that occur in a template)."""
    _, positions = shingles.locate(hits)
    aligned_starts = hits - positions % size_class.stride
    previous_starts = aligned_starts[positions >= size_class.stride] - size_class.stride
    starts, n_hits = np.unique(
        np.concatenate([aligned_starts, previous_starts]), return_counts=True
    )
    starts = starts[n_hits >= size_class.least_needed]
    rows, positions = shingles.locate(starts)
    return starts, np.minimum(2 * size_class.stride, shingles.counts[rows] - positions)


def _scan_documents(
    documents: DataFrame, size_classes: list[_SizeClass], config: MatchConfig
) -> DataFrame:
    """Return each row's candidate ``windows``, with band ``keys`` and the matching shingles and offsets in ``found``."""
    vocabulary = pa.array(
        np.concatenate([size_class.vocabulary for size_class in size_classes])
    )

    def scan_batch(batch: pa.RecordBatch) -> dict:
        tokens = TokenizedBatch(batch["text"], ALPHANUMERIC)
        shingles = tokens.shingles(config.shingle_words)
        hits = np.flatnonzero(
            pc.is_in(shingles.hashes, vocabulary).to_numpy(zero_copy_only=False)
        )
        spans = dict(
            zip(
                ("start", "end"),
                tokens.spans(*shingles.locate(hits), config.shingle_words),
            )
        )
        hit_structs = pa.record_batch(
            {"shingle": shingles.hashes[hits].view(np.int64), **spans}
        ).to_struct_array()
        rows, windows = [], []
        for size_class in size_classes:
            starts, lengths = _candidate_windows(
                shingles,
                hits[np.isin(shingles.hashes[hits], size_class.vocabulary)],
                size_class,
            )
            hit_starts = np.searchsorted(hits, starts)
            hit_ends = np.searchsorted(hits, starts + lengths)
            columns = {
                "keys": _minhash_bands(
                    Shingles(shingles.hashes[concat_ranges(starts, lengths)], lengths),
                    size_class,
                    config,
                ),
                "found": to_list_array(
                    hit_structs.take(concat_ranges(hit_starts, hit_ends - hit_starts)),
                    hit_ends - hit_starts,
                ),
            }
            rows.append(shingles.locate(starts)[0])
            windows.append(pa.record_batch(columns).to_struct_array())
        rows = np.concatenate(rows)
        windows_by_row = to_list_array(
            pa.concat_arrays(windows).take(np.argsort(rows)),
            np.bincount(rows, minlength=len(batch)),
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "windows": windows_by_row,
        }

    window_schema = "struct<keys: array<long>, found: array<struct<shingle: long, start: long, end: long>>>"
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("digest"), "text"
    )
    return map_batches(
        texts, scan_batch, f"doc_id long, digest long, windows array<{window_schema}>"
    )


def _verify_notice(config: MatchConfig) -> Column:
    """Return a notice struct if a window's ``found`` shingles cover enough of the template's ``shingles``, else null."""

    def build_notice(matched: Column) -> Column:
        n_matched = F.size(F.array_distinct(matched.shingle))
        template_size = F.size("shingles")
        is_contained = (
            n_matched * config.containment.denominator
            >= template_size * config.containment.numerator
        )
        span = F.array_min(matched.start).alias("start"), F.array_max(
            matched.end
        ).alias("end")
        return F.when(
            is_contained,
            F.struct(
                *span,
                "license",
                "terms",
                (n_matched / template_size).alias("containment"),
            ),
        )

    matched = F.filter("found", lambda hit: F.array_contains("shingles", hit.shingle))
    return F.when(F.col("shingles").isNotNull(), bind_value(matched, build_notice))


def _resolve_overlapping_notices(notices: Column) -> Column:
    """Drop notices that overlap a match with higher containment, such as another version of the same license."""

    def is_best_match(notice: Column) -> Column:
        def is_better_overlap(other: Column) -> Column:
            return (
                (other.containment > notice.containment)
                & (other.start < notice.end)
                & (notice.start < other.end)
            )

        return (notice.containment == 1) | ~F.exists(notices, is_better_overlap)

    return F.filter(notices, is_best_match)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses``, most restrictive ``terms`` and ``notices``.

    A notice has ``start`` and ``end`` offsets in code points, ``license``, ``terms`` and ``containment``.
    Matching ignores ASCII case, ASCII punctuation and line breaks. Texts without a notice, including null
    or empty ones, get empty arrays and null terms. Rows are deduplicated by id and text. The templates
    are broadcast, so exceeding a fixed size limit raises ``ValueError``.
    """
    size_classes, template_table = _build_template_index(templates, config)
    template_index = documents.sparkSession.createDataFrame(template_table)
    buckets = template_index.select(F.explode("keys").alias("key"), "template")
    bands = (
        _scan_documents(documents, size_classes, config)
        .select("doc_id", "digest", F.inline_outer("windows"))
        .select(
            "doc_id", "digest", "found", F.posexplode_outer("keys").alias("band", "key")
        )
    )
    # Keep each window's first band even if unmatched, so documents without notices remain in the result.
    band_matches = bands.join(F.broadcast(buckets), "key", "left").filter(
        "template IS NOT NULL OR coalesce(band, 0) = 0"
    )
    candidates = band_matches.select("doc_id", "digest", "found", "template").distinct()
    per_document = (
        candidates.join(F.broadcast(template_index.drop("keys")), "template", "left")
        .groupBy("doc_id", "digest")
        .agg(
            bind_value(
                F.sort_array(F.collect_set(_verify_notice(config))),
                _resolve_overlapping_notices,
            ).alias("notices")
        )
    )
    notices = F.col("notices")
    return per_document.select(
        "doc_id",
        F.sort_array(F.array_distinct(notices.license)).alias("licenses"),
        F.try_element_at(
            F.array_intersect(F.lit(list(TERMS)), notices.terms), F.lit(-1)
        ).alias("terms"),
        notices,
    )
