"""Name normalization and blocking keys for fuzzy matching by edit distance."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from itertools import combinations, product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Longer strings use segment keys because they have too many deletion variants.
MAX_DELETION_KEY_LENGTH = 24
# Number of segments hashed into each segment key.
SEGMENTS_PER_KEY = 4


def plain_form(name: Column | str) -> Column:
    """Normalize a name to lowercase NFKD, keeping only a-z and 0-9. Uses a UDF as Spark lacks Unicode normalization."""

    def normalize_nfkd(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFKD")

    return F.regexp_replace(
        F.lower(F.arrow_udf(normalize_nfkd, StringType())(name)), "[^a-z0-9]+", ""
    )


def _single_deletion_variants(texts: Column) -> Column:
    def generate_variants(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    return F.array_distinct(F.flatten(F.transform(texts, generate_variants)))


def _deletion_keys(text: Column, max_distance: int) -> Column:
    """Hash every variant with up to ``max_distance`` deletions. Strings within that edit distance share a variant."""
    variants = F.array(text)
    for _ in range(max_distance):
        variants = _single_deletion_variants(variants)
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_alignments(
    max_distance: int, max_shift: int
) -> Iterator[list[int | None]]:
    """Yield each alignment as per-segment shifts (None for edited segments) followed by the total length change."""
    segments = range(SEGMENTS_PER_KEY + max_distance)
    length_deltas = product(range(-max_shift, max_shift + 1), repeat=max_distance)
    for edited, deltas in product(combinations(segments, max_distance), length_deltas):
        if sum(map(abs, deltas)) <= max_shift:
            shifts = (
                sum(deltas[: bisect_left(edited, segment)]) for segment in segments
            )
            yield [
                *(
                    None if segment in edited else shift
                    for segment, shift in enumerate(shifts)
                ),
                sum(deltas),
            ]


def _segment_keys(text: Column, max_distance: int, max_shift: int) -> Column:
    """Hash each alignment's unedited segments. Edits alter at most ``max_distance`` segments and only shift others."""
    n_segments = SEGMENTS_PER_KEY + max_distance

    def build_key(alignment: Column) -> Column:
        indexed_length = F.length(text) - alignment[n_segments]

        def extract_segment(shift: Column, index: Column) -> Column:
            start, end = (
                F.floor(indexed_length * boundary / n_segments).cast("int")
                for boundary in (index, index + 1)
            )
            return F.coalesce(F.substr(text, start + shift + 1, end - start), F.lit(""))

        return F.xxhash64(
            indexed_length,
            F.transform(F.slice(alignment, 1, n_segments), extract_segment),
        )

    alignments = F.from_json(
        F.lit(json.dumps(list(_segment_alignments(max_distance, max_shift)))),
        "array<array<int>>",
    )
    return F.array_distinct(F.transform(alignments, build_key))


def listed_spelling_keys(text: Column, max_distance: int) -> Column:
    """Return index-side join keys. Any string within ``max_distance`` has one in its :func:`sought_spelling_keys`.

    Each key covers most of the string, so names that only share a word do not become candidate pairs.
    """
    is_short = F.length(text) <= MAX_DELETION_KEY_LENGTH
    return F.when(is_short, _deletion_keys(text, max_distance)).otherwise(
        _segment_keys(text, max_distance, 0)
    )


def sought_spelling_keys(text: Column, max_distance: int) -> Column:
    """Return probe-side join keys for finding indexed strings within ``max_distance`` edits."""
    deletion_keys = F.when(
        F.length(text) - max_distance <= MAX_DELETION_KEY_LENGTH,
        _deletion_keys(text, max_distance),
    )
    segment_keys = F.when(
        F.length(text) + max_distance > MAX_DELETION_KEY_LENGTH,
        _segment_keys(text, max_distance, max_distance),
    )
    return F.flatten(F.array_compact(F.array(deletion_keys, segment_keys)))
