"""Detect benchmark contamination with a prefix-filtered set join (Chaudhuri et al. 2006, Xiao et al. 2008).

A benchmark window is a set of shingles with their offsets. A document span missing at most ``n`` of
them must contain one of any ``n + 1``, so only the window's rarest shingles are needed as join keys,
which keeps very common phrases out of the join. Length and position filters then prune the
candidates, and each remaining window-sized span is verified by exact word comparison.

Texts are read once and never shuffled: the scan emits only shingles that pass a Bloom filter built
from the benchmark. The filter is bounded in size, and the benchmark itself is not broadcast.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.functions.arrays import evaluate_once
from netledger.llm.batches import to_list_array, map_batches, concat_ranges
from netledger.llm.words import ALPHANUMERIC, TokenizedBatch
from netledger.operators.combine import lookup
from netledger.storage import Scratch, stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for benchmark overlap detection.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. It matches
    when at least the ``containment`` fraction of its shingles appear at their offsets (by default, all).
    An undersized Bloom filter produces more false positives but does not change the result.
    """

    window_words: int = 10
    containment: Fraction = Fraction(1)
    shingle_words: int = 5
    max_filter_bytes: int = 32 << 20

    def shingles(self, words: Column) -> Column:
        """Return the shingles of a window, in order."""
        return F.transform(
            _ngrams(words, self.shingle_words), lambda ngram: F.array_join(ngram, " ")
        )

    def allowed_misses(self, n_shingles: Column) -> Column:
        max_miss_ratio = 1 - self.containment
        return F.floor(
            n_shingles * max_miss_ratio.numerator / max_miss_ratio.denominator
        )


def _ngrams(words: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words, start, length))


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs, where ``window`` is an array of words."""
    words = F.regexp_extract_all(
        F.translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        F.lit(WORD_PATTERN),
        0,
    )
    items = benchmark.select("item_id", evaluate_once(words).alias("words")).filter(
        "size(words) > 0"
    )
    return items.select(
        "item_id",
        F.explode(_ngrams(F.col("words"), config.window_words)).alias("window"),
    ).distinct()


def _bloom_cells_and_masks(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to a 64-bit cell of a blocked Bloom filter and a mask of its four bits in that cell."""
    masks = np.zeros(len(hashes), np.uint64)
    for i in range(4):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * n_cells >> 32).view(np.int64), masks.view(np.int64)


def _build_bloom_filter(shingles: DataFrame, n_cells: int) -> np.ndarray:
    def compute_masks(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["shingle"], ALPHANUMERIC)
        by_width = {
            width: words.shingles(width) for width in set(words.counts.tolist())
        }
        hashes = [
            ngrams.hashes[ngrams.starts()[words.counts == width]]
            for width, ngrams in by_width.items()
        ]
        return dict(
            zip(
                ("cell", "bits"),
                _bloom_cells_and_masks(np.concatenate(hashes), n_cells),
            )
        )

    masks = map_batches(
        shingles.select("shingle"), compute_masks, "cell long, bits long"
    )
    cell_masks = masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _find_candidate_hits(
    documents: DataFrame, shingles: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each row's ``n_words`` and ``sightings``, the candidate shingle hits that pass the Bloom filter.

    Each hit's ``context`` holds all words that a window containing it could cover, starting at word index ``first``.
    """
    n_shingles, widths = shingles.agg(
        F.count("*"), F.collect_set(F.size(F.split("shingle", " ")))
    ).first()
    n_cells = min(4 * n_shingles + 1, config.max_filter_bytes // 8)
    bloom = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(shingles, n_cells)
    )

    def probe_filter(words: TokenizedBatch, width: int) -> np.ndarray:
        ngrams = words.shingles(width)
        cells, masks = _bloom_cells_and_masks(ngrams.hashes, n_cells)
        rows, positions = ngrams.locate(
            np.flatnonzero(bloom.value[cells] & masks == masks)
        )
        return np.stack([rows, positions, np.full(len(rows), width)])

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], ALPHANUMERIC)
        hits = np.hstack(
            [
                np.empty((3, 0), np.int64),
                *(probe_filter(words, width) for width in widths),
            ]
        )
        rows, positions, width = hits[:, np.argsort(hits[0], kind="stable")]
        margin = np.where(width < config.shingle_words, 0, config.window_words - width)
        starts = np.maximum(positions - margin, 0)
        lengths = np.minimum(positions + width + margin, words.counts[rows]) - starts
        context = to_list_array(
            words.strings(concat_ranges(words.firsts[rows] + starts, lengths)), lengths
        )
        fields = {
            "position": positions,
            "width": width,
            "first": starts,
            "context": context,
        }
        row_hits = to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(rows, minlength=len(batch)),
        )
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "n_words": words.counts,
            "sightings": row_hits,
        }

    hit_schema = (
        "struct<position: long, width: long, first: long, context: array<string>>"
    )
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("doc_id", "text").alias("digest"),
        "text",
    )
    return map_batches(
        texts,
        scan_batch,
        f"doc_id long, digest long, n_words long, sightings array<{hit_schema}>",
    )


def _select_prefix_shingles(
    shingles: DataFrame, candidate_hits: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's ``allowed_misses + 1`` shingles with the lowest corpus frequency."""
    frequencies = candidate_hits.groupBy("shingle").agg(F.count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        lookup(shingles, frequencies, ["shingle"], "left")
        .withColumn("n_rarer", F.row_number().over(by_frequency) - 1)
        .filter(F.col("n_rarer") <= config.allowed_misses(F.col("n_shingles")))
        .filter("frequency > 0")
        .select("shingle", "window", "offset", "n_shingles")
    )


def _find_window_matches(
    candidate_hits: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the ``window`` and ``start`` of each verified match, once per matching prefix shingle."""
    candidates = lookup(candidate_hits, prefixes, ["shingle"]).withColumn(
        "start", F.expr("position - `offset`")
    )
    in_bounds = F.expr(
        "size(window) <= n_words AND start BETWEEN 0 AND n_words - size(window)"
    )
    span = F.expr("slice(context, start - first + 1, size(window))")
    mismatches = F.zip_with(
        config.shingles(span),
        config.shingles(F.col("window")),
        lambda left, right: left != right,
    )
    is_contained = F.size(F.array_remove(mismatches, False)) <= config.allowed_misses(
        F.col("n_shingles")
    )
    return candidates.filter(F.when(in_bounds, is_contained)).select(
        "row", "window", "start"
    )


def compute_benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` and ``item_ids`` for each input row.

    ``hit_words`` holds the zero-based positions of words inside any matched window, and ``item_ids``
    holds the benchmark items those windows came from; both are sorted. Words are runs of ASCII
    letters, digits and non-ASCII characters, with A-Z lowercased. Null text has no words. Items with
    a null ID contribute to ``hit_words`` but not ``item_ids``. Duplicate items count once, while
    duplicate documents and documents with a null ID each get their own row.
    """
    with Scratch(documents.sparkSession) as scratch:
        item_windows = scratch.stage(_build_benchmark_windows(benchmark, config))
        windows = (
            item_windows.select("window")
            .distinct()
            .withColumn("shingles", config.shingles(F.col("window")))
        )
        shingles = scratch.stage(
            windows.selectExpr(
                "window",
                "size(shingles) AS n_shingles",
                "posexplode(shingles) AS (`offset`, shingle)",
            )
        )
        scanned = scratch.stage(
            _find_candidate_hits(documents, shingles, config)
        ).withColumn("row", F.struct("doc_id", "digest"))
        candidates = scanned.selectExpr(
            "row", "n_words", "inline(sightings)"
        ).withColumn(
            "shingle",
            F.expr("array_join(slice(context, position - first + 1, width), ' ')"),
        )
        matches = scratch.stage(
            _find_window_matches(
                candidates,
                _select_prefix_shingles(shingles, candidates, config),
                config,
            )
        )
        hit_words = matches.selectExpr(
            "row", "explode(sequence(start, start + size(window) - 1)) AS hit_word"
        )
        hit_items = lookup(
            matches.select("row", "window").distinct(), item_windows, ["window"]
        ).select("row", "item_id")
        agg_exprs = (
            F.array_sort(F.collect_set(name)).alias(f"{name}s")
            for name in ("hit_word", "item_id")
        )
        hits_by_row = (
            hit_words.unionByName(hit_items, allowMissingColumns=True)
            .groupBy("row")
            .agg(*agg_exprs)
        )
        hit_columns = (
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        )
        return stage(
            scanned.join(hits_by_row, "row", "left").select(
                "doc_id", "n_words", *hit_columns
            )
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows that match no benchmark window, unchanged. Rows sharing an ID are kept or dropped together."""
    row_key = F.coalesce(documents.doc_id, F.xxhash64(documents.text))
    overlap = compute_benchmark_overlap(
        documents.select(row_key.alias("doc_id"), "text"), benchmark, config
    )
    contaminated = overlap.filter("size(hit_words) > 0")
    return documents.join(contaminated, row_key == contaminated.doc_id, "left_anti")
