"""Detect credentials from the names they are assigned to.

Each text is lexed into assignments. Constants are propagated through references and concatenations.
A literal's score is the highest name sensitivity times value plausibility among the assignments it flows
into. For example, ``a = "x7Kp2mQ9"`` is flagged if ``db_password = a`` follows. Three fixed patterns also
detect credentials that are recognisable without parsing. No shuffle is required.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from netledger.llm.assignments import Term, parse_assignments
from netledger.llm.batches import map_texts
from netledger.llm.spans import mask_spans, replace_text

MIN_SCORE = 0.5
MASK = "[SECRET]"

# Maps each kind to (regex, minimum capture group length). Shorter matches are discarded and not retried.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}
SECRET_KINDS = (*PATTERNS, "literal")
# Any text with a finding matches this pattern, so other texts need not be sent from the JVM to Python.
_PREFILTER_PATTERN = r"[:=<]|AKIA|[0-9a-f]{24}"

# Confidence that a name holds a credential, keyed by a pattern matched against its snake_case form.
_SENSITIVE_NAMES = {
    re.compile(
        r"(password|passwd|passphrase|secret|token|credentials?|apikey)(_|$)|(^|_)(pwd|pass)(_|$)"
    ): 0.95,
    re.compile(
        r"(^|_)(api|access|account|private|signing|encryption|license|master)_key(_|$)"
    ): 0.95,
    re.compile(
        r"(^|_)(key|auth|authorization|bearer|cookie|salt|session|signature)(_|$)"
    ): 0.55,
}
# Names with these suffixes hold metadata about a credential rather than the credential itself.
_METADATA_NAME = re.compile(
    r"_(count|dir|endpoint|env|expiry|field|file|format|header|hint|id|label|length|limit|message|name|path"
    r"|pattern|policy|prompt|size|timeout|ttl|type|uri|url)$"
)
_PLACEHOLDER = re.compile(
    r"(?i)^(.)\1*$|^[<\[{%].*[>\]}%]$|^(your|my)[ _-]|change.?me|placeholder|redacted|^(example|undefined|password)$"
)
_WORDS_ONLY = re.compile(r"[^\W\d]++(?:[.-][^\W\d]++)*+[.!?]?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_VALUE_CHARS = 6
_STRONG_ENTROPY_BITS = 80
# Truncate values to this length for scoring, since concatenated constants can double in length on every line.
_MAX_SCORED_CHARS = 256

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, target: string, score: double>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    target: str | None
    score: float


@dataclass
class _Constant:
    """An assigned value with its literals, the constants it references, and the top-scoring target it flows into."""

    target: str
    value: str = ""
    is_quoted: bool = False
    score: float = 0.0
    literals: list[Term] = field(default_factory=list)
    sources: list["_Constant"] = field(default_factory=list)


def score_name_sensitivity(name: str) -> float:
    """Return the confidence, from 0 to 1, that a variable or setting with this name holds a credential."""
    normalized = "_".join(_NAME_WORD.findall(name)).lower()
    if _METADATA_NAME.search(normalized):
        return 0.0
    return max(
        (
            weight
            for pattern, weight in _SENSITIVE_NAMES.items()
            if pattern.search(normalized)
        ),
        default=0.0,
    )


def score_value_plausibility(value: str, is_quoted: bool) -> float:
    """Score a value's plausibility as a secret by its entropy. Sentences and unquoted plain words score half."""
    if len(value) < _MIN_VALUE_CHARS or _PLACEHOLDER.search(value):
        return 0.0
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in Counter(value).values()
    )
    is_prose = value.count(" ") > 1 or not is_quoted and _WORDS_ONLY.fullmatch(value)
    return (1 + min(entropy_bits / _STRONG_ENTROPY_BITS, 1)) / (4 if is_prose else 2)


def _resolve_constants(text: str) -> list[_Constant]:
    """Return the assignments in order, resolving each reference to its most recently assigned value."""
    constants, bindings = [], {}
    for name, terms in parse_assignments(text):
        constant = _Constant(name)
        for term in terms:
            if term.form != "quoted" and (
                source := bindings.get(term.text.removeprefix("$"))
            ):
                constant.sources.append(source)
                term_value = source.value
                is_quoted = source.is_quoted
            elif (
                term.form == "quoted"
                or term.form == "bare"
                and not term.text.startswith("$")
            ):
                constant.literals.append(term)
                term_value = term.text
                is_quoted = term.form == "quoted"
            else:
                continue
            constant.value = (constant.value + term_value)[:_MAX_SCORED_CHARS]
            constant.is_quoted |= is_quoted
        if sensitivity := score_name_sensitivity(name):
            constant.score = sensitivity * score_value_plausibility(
                constant.value, constant.is_quoted
            )
        constants.append(constant)
        bindings[name] = constant
    return constants


def _score_literals(text: str) -> Iterator[Finding]:
    """Propagate scores backwards from each constant to its sources, and yield a finding per literal."""
    for constant in reversed(_resolve_constants(text)):
        for source in constant.sources:
            if constant.score > source.score:
                source.score, source.target = constant.score, constant.target
        for term in constant.literals:
            yield Finding(
                "literal",
                term.start,
                term.start + len(term.text),
                constant.target,
                constant.score,
            )


def scan_text(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Return the findings in one text, sorted by start offset and then by the order of ``SECRET_KINDS``."""
    findings = [
        Finding(kind, *match.span(), None, 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    findings += (
        finding for finding in _score_literals(text) if finding.score >= min_score
    )
    return sorted(findings, key=lambda finding: finding.start)


def secret_spans(text: Column, min_score: float = MIN_SCORE) -> Column:
    """Return an array of findings (``kind``, ``start``, ``end``, ``target``, ``score``); empty for null text."""
    arrow_type = to_arrow_type(DataType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scan_text(text, min_score) if text else [] for text in texts.to_pylist()],
            arrow_type,
        )

    return map_texts(
        F.when(text.rlike(_PREFILTER_PATTERN), text), scan_batch, _FINDINGS_SCHEMA
    )


def find_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Scan each row independently and return ``doc_id`` and ``spans``. Duplicate rows and null IDs are preserved."""
    return documents.select(
        "doc_id", secret_spans(F.col("text"), min_score).alias("spans")
    )


def mask_secrets(documents: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace each finding with ``[SECRET]``. Rows with no findings or null text are returned unchanged."""
    text = F.col("text")
    return replace_text(
        documents,
        mask_spans(text, secret_spans(text, min_score), lambda span: F.lit(MASK)),
    )
