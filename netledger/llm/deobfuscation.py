"""Deobfuscate leetspeak, inserted separators and repeated letters with a noisy-channel model.

An obfuscated span such as ``1d10t``, ``i d i o t`` or ``idiooot`` is expanded into a lattice of candidates
for each character, with channel costs reflecting how likely each obfuscation is. Viterbi decoding
finds the lowest-cost path under those costs and a character 4-gram model of the corpus.
Other words are unambiguous and are passed through.
"""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import map_batches

# Letters that each character may represent: digits and symbols first, then Cyrillic homoglyphs.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "€": "e", "!": "il", "|": "il", "+": "t", "*": "aeiou"},
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}

# Channel costs in nats: substituting a letter, dropping padding, dropping a repeat, and keeping a non-letter.
_SUBSTITUTED = 1.0
_PADDING = 0.5
_HELD = 0.3
_MEANT_AS_SIGN = 2.5
# At each character, prune paths whose cost exceeds the best by more than this.
_BEAM_THRESHOLD = 15.0

# Model alphabet: word boundary, a-z, any other letter, and digits or symbols that may be obfuscated letters.
_GAP, _OTHER_LETTER, _SIGN = 0, 27, 28
_SYMBOL_BITS, _ORDER = 5, 4
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_CONTEXT_MASK = _ALPHABET_SIZE ** (_ORDER - 1) - 1
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NGRAM_BATCH_BYTES = 8 << 20

_LETTER = "a-zß-ɏ"
_STAND_IN = "0-9@$€аеіорсух"
# Characters treated as obfuscation only inside a word, including the soft hyphen and zero-width characters.
_INNER_SEPARATOR = r"!|+*._\xad\u200b-\u200d\-"
_WORD_CHAR = f"[{_LETTER}{_STAND_IN}]"
_OBFUSCATED_SPAN = re.compile(
    rf"""(?<!{_WORD_CHAR})(?:
        {_WORD_CHAR}(?:[ {_INNER_SEPARATOR}]{{1,3}}{_WORD_CHAR}(?!{_WORD_CHAR})){{2,}}+
      | (?=[{_LETTER}]*+(?:[{_STAND_IN}]|[{_INNER_SEPARATOR}]{{1,3}}+{_WORD_CHAR})|[{_LETTER}]*?([a-z])\1\1)
        [!|]?{_WORD_CHAR}++(?:[{_INNER_SEPARATOR}]{{1,3}}+{_WORD_CHAR}++)*+
    )""",
    re.VERBOSE,
)
_HAS_LETTER = re.compile(f"[{_LETTER}]")


def _char_to_symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - ord("a") + 1
    return (
        _OTHER_LETTER
        if not character.isascii()
        else _SIGN if character in "0123456789@$" else _GAP
    )


_BYTE_TO_SYMBOL = bytes(_char_to_symbol(chr(byte)) for byte in range(256))


def _count_ngrams(batch: pa.RecordBatch) -> dict:
    padding = b" " * (_ORDER - 1)
    data = padding.join(
        [b"", *filter(None, batch["text"].cast(pa.large_binary()).to_pylist()), b""]
    ).lower()
    symbols = np.frombuffer(
        data.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES), np.uint8
    )
    ngrams = np.zeros(len(symbols) - _ORDER + 1, np.int32)
    for offset in range(_ORDER):
        ngrams <<= _SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    counts = np.bincount(ngrams)
    return {"gram": np.flatnonzero(counts), "n": counts[counts > 0]}


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all texts and return a fixed-size table of negative log probabilities in nats.

    Uses Witten-Bell interpolation (1991). Context never crosses a word boundary. N-grams with a possible
    substitution or a tripled letter are excluded so that frequent obfuscations are not learned as normal text.
    """
    ngrams = map_batches(
        documents.select("text"), _count_ngrams, "gram long, n long", _NGRAM_BATCH_BYTES
    )
    totals = ngrams.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    ngrams = totals["gram"].to_numpy()
    symbols = np.array(np.unravel_index(ngrams, (_ALPHABET_SIZE,) * _ORDER))
    is_tripled = (
        (symbols[2:] == symbols[1:-1])
        & (symbols[2:] == symbols[:-2])
        & ~np.isin(symbols[2:], (_GAP, _OTHER_LETTER))
    )
    counts = np.zeros((_ALPHABET_SIZE,) * _ORDER)
    counts.flat[ngrams] = totals["n"].to_numpy() * ~(
        is_tripled.any(axis=0) | (symbols == _SIGN).any(axis=0)
    )

    probabilities = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
    for order in range(1, _ORDER + 1):
        order_counts = counts.sum(axis=tuple(range(_ORDER - order)))
        backoff_probs = probabilities
        n_types = np.count_nonzero(order_counts, axis=-1, keepdims=True) + 1
        probabilities = (order_counts + n_types * backoff_probs) / (
            order_counts.sum(axis=-1, keepdims=True) + n_types
        )
        crosses_boundary = (np.indices(order_counts.shape)[1:-1] == _GAP).any(axis=0)
        probabilities = np.where(crosses_boundary, backoff_probs, probabilities)
    return -np.log(probabilities).astype(np.float32).ravel()


def build_lattice(span: str) -> Iterator[list[tuple[str, int | None, float]]]:
    """Yield each character's candidates as (output text, model symbol or None, channel cost) tuples."""
    for character, run in groupby(span):
        candidates = [
            (letter, _char_to_symbol(letter), _SUBSTITUTED)
            for letter in HOMOGLYPHS.get(character, "")
        ]
        if _HAS_LETTER.match(character):
            candidates.append((character, _char_to_symbol(character), 0.0))
        else:
            candidates.append((character, _GAP, _MEANT_AS_SIGN))
        if not character.isalnum() and character not in "@$€!|":
            candidates.append(("", None, _PADDING))
        yield candidates
        repeats = len(list(run)) - 1
        yield from [
            [*candidates, ("", None, _HELD)] if repeats > 1 else candidates
        ] * repeats


def decode(span: str, costs: memoryview) -> str:
    """Return the span's lowest-cost decoding. Each Viterbi state maps the last three symbols to a cost and path."""
    states = {_GAP: (0.0, None)}
    for candidates in build_lattice(span):
        next_states = {}
        beam_cutoff = min(cost for cost, _ in states.values()) + _BEAM_THRESHOLD
        for context, (cost, path) in states.items():
            for text, symbol, channel_cost in candidates if cost <= beam_cutoff else ():
                next_context, total = context, cost + channel_cost
                if symbol is not None:
                    ngram = context << _SYMBOL_BITS | symbol
                    next_context = ngram & _CONTEXT_MASK if symbol != _GAP else _GAP
                    total = total + costs[ngram]
                if (
                    next_context not in next_states
                    or total < next_states[next_context][0]
                ):
                    next_states[next_context] = (total, (text, path))
        states = next_states
    best_context = min(
        states,
        key=lambda context: states[context][0] + costs[context << _SYMBOL_BITS | _GAP],
    )
    chars, path = [], states[best_context][1]
    while path:
        text, path = path
        chars.append(text)
    return "".join(reversed(chars))


def make_deobfuscator(character_costs: np.ndarray) -> Callable[[str | None], str]:
    """Return a function that NFKC-normalizes, lowercases and deobfuscates text. Null input becomes ''."""
    costs = memoryview(character_costs)

    @lru_cache(maxsize=1 << 16)
    def decode_span(span: str) -> str:
        return decode(span, costs) if _HAS_LETTER.search(span) else span

    def deobfuscate(text: str | None) -> str:
        return _OBFUSCATED_SPAN.sub(
            lambda match: decode_span(match[0]),
            unicodedata.normalize("NFKC", text or "").lower(),
        )

    return deobfuscate
