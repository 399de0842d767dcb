"""PII candidate patterns and weak labeling functions, implemented as column expressions.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Individual labelers may be noisy.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
_CUE_WINDOW_WORDS = 4

# Gazetteers: common given names, street types, top-level domains, calling codes, card issuer prefixes,
# and IBAN country codes.
GIVEN_NAMES = """
    ahmed alice ali ana andrea andreas anna anne antonio barbara carlos carmen catherine charles chen claire daniel
    david elena elizabeth emily emma fatima francisco françois george hans helen isabel ivan jacques james jane javier
    jean jennifer jessica john jorge josé joseph juan julia jürgen karen klaus laura linda lisa lucas luis manuel
    maria maría marie martin mary matthew michael michel miguel mohammed monika nicolas olga olivia patricia paul
    pedro peter philippe pierre priya richard robert sabine sarah sofia sophie stefan susan thomas ursula wei william
    wolfgang yuki
"""
STREET_TYPES = "avenue boulevard court drive lane place road square street terrace way"
TOP_LEVEL_DOMAINS = (
    "au br ca ch cn com de edu es fr gov in info io it jp net nl org ru uk us"
)
CALLING_CODES = (
    "1 7 20 27 30 31 32 33 34 39 41 43 44 45 46 47 48 49 52 54 55 61 81 82 86 90 91"
)
CARD_ISSUER_PREFIXES = "4 34 35 36 37 51 52 53 54 55 60 62 65"
IBAN_COUNTRY_CODES = "at be ch de dk es fi fr gb ie it lu nl no pl pt se"

# Words indicating that a span refers to an organisation, place, role or machine.
IMPERSONAL_WORDS = """
    admin city college company corporation county foundation gmbh hospital hotel inc info institute license localhost
    ltd museum noreply postmaster school support university webmaster
"""
# Context words indicating that the number after them is not PII.
OTHER_NUMBER_CUES = "build invoice isbn mask netmask order part release revision section serial sku version"
# Capitalised words that can precede a name but are not part of it.
_TITLES = "Dear|Hello|Hi|Contact|Call|Ask|The|Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Madame|Monsieur|Señor|Señora"

_CAPITALISED = r"\p{Lu}\p{Ll}++"
# A number that is not part of a longer group of digits.
_STANDALONE_NUMBER = r"(?=[(0-9])(?<![0-9+][ .()/-]{{0,2}})(?:{})(?![ ./-]?[0-9])"
_DIGITS = "[0-9][0-9]"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _last_word(value: Column) -> Column:
    return F.array(F.try_element_at(words(value), F.lit(-1)))


def _leading_prefixes(value: Column) -> Column:
    first_word = F.get(words(value), 0)
    return F.array(F.substring(first_word, 1, 1), F.substring(first_word, 1, 2))


def _any_in(tokens: Column, vocabulary: str) -> Column:
    return F.exists(tokens, lambda token: token.isin(vocabulary.split()))


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, digit: acc + digit,
    )
    return F.length(_extract_digits(value)).between(14, 19) & (luhn_sum % 10 == 0)


def _has_valid_iban_checksum(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class Kind:
    """Candidate pattern and labeler settings for one kind of PII.

    ``pattern`` extracts candidates of at least ``min_chars`` from texts that match the ``needs`` prefilter.
    Backtracking is limited, so long runs of digits or letters are matched in linear time. Valid spans are
    always reported for a ``certain`` kind, and get a positive format vote for a ``distinctive`` kind.
    """

    name: str
    pattern: str
    cues: str
    needs: str = ""
    min_chars: int = 1
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    certain: bool = False
    distinctive: bool = True
    gazetteer: str = ""
    gazetteer_keys: Callable[[Column], Column] = words


_EMAIL_CUES = "contact correo courriel email mail mailto write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

PII_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _EMAIL_CUES,
        needs="@",
        certain=True,
        gazetteer=TOP_LEVEL_DOMAINS,
        gazetteer_keys=_last_word,
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "address client host ip login",
        needs=r"[0-9]\.",
        is_valid=_is_ipv4_address,
        certain=True,
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "amex card carte credit debit karte mastercard tarjeta visa",
        min_chars=13,
        is_valid=_is_valid_card_number,
        certain=True,
        gazetteer=CARD_ISSUER_PREFIXES,
        gazetteer_keys=_leading_prefixes,
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        min_chars=8,
        is_valid=lambda value: F.length(_extract_digits(value)).between(10, 15),
        certain=True,
        gazetteer=CALLING_CODES,
        gazetteer_keys=_leading_prefixes,
    ),
    Kind(
        "local_phone",
        _STANDALONE_NUMBER.format(
            r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}"
        ),
        _PHONE_CUES,
        needs=_DIGITS,
        distinctive=False,
    ),
    Kind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        _EMAIL_CUES,
        needs=r"[\[(]at[\])]",
        gazetteer=TOP_LEVEL_DOMAINS,
        gazetteer_keys=_last_word,
    ),
    Kind(
        "national_id",
        _STANDALONE_NUMBER.format("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "id insurance security social ssn taxpayer",
        needs=_DIGITS,
        is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Kind(
        "bank_account",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        "account bank compte cuenta iban konto",
        needs="[A-Z][A-Z][0-9][0-9]",
        is_valid=_has_valid_iban_checksum,
        gazetteer=IBAN_COUNTRY_CODES,
        gazetteer_keys=_leading_prefixes,
    ),
    Kind(
        "birth_date",
        _STANDALONE_NUMBER.format(
            "[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4}"
        ),
        "birth birthday born dob geboren nacida nacido nacimiento naissance né née",
        needs=_DIGITS,
        distinctive=False,
    ),
    Kind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        "address adresse dirección lives living resides wohnt",
        needs=r"[0-9] \p{Lu}",
        distinctive=False,
        gazetteer=STREET_TYPES,
    ),
    Kind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{_TITLES})(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}(?!\p{{L}})",
        "author dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora signed sincerely",
        distinctive=False,
        gazetteer=GIVEN_NAMES,
    ),
)


def _vote(label: int, condition: Column) -> Column:
    return F.when(condition, label).otherwise(0)


def _words_before(span: Column) -> Column:
    return F.slice(F.reverse(words(span.before)), 1, _CUE_WINDOW_WORDS)


def regex_form(kind: Kind, span: Column) -> Column:
    return F.when(kind.is_valid(span.value), int(kind.distinctive)).otherwise(-1)


def regex_filler(kind: Kind, span: Column) -> Column:
    """Vote against placeholder values: a single repeated digit, or the same word twice in a row."""
    return _vote(
        -1, span.value.rlike(r"^\W*+([0-9])(?:\1|\W)*+$|(?<!\S)(\p{L}++) \2(?!\S)")
    )


def gazetteer_personal(kind: Kind, span: Column) -> Column:
    return _vote(1, _any_in(kind.gazetteer_keys(span.value), kind.gazetteer))


def gazetteer_impersonal(kind: Kind, span: Column) -> Column:
    return _vote(-1, _any_in(words(span.value), IMPERSONAL_WORDS))


def context_cue(kind: Kind, span: Column) -> Column:
    return _vote(1, _any_in(_words_before(span), kind.cues))


def context_other_number(kind: Kind, span: Column) -> Column:
    return _vote(
        -1,
        span.value.rlike("^[+(]?[0-9]")
        & _any_in(_words_before(span), OTHER_NUMBER_CUES),
    )


# Maps each labeler to its prior accuracy.
LABELERS = {
    regex_form: 0.9,
    regex_filler: 0.9,
    gazetteer_personal: 0.75,
    gazetteer_impersonal: 0.85,
    context_cue: 0.8,
    context_other_number: 0.85,
}

# Additional features that let the span classifier resolve cases where the votes are inconclusive.
SPAN_FEATURES = {
    "glued_to_text": lambda span: span.before.rlike(r"[\p{L}\p{N}_]\z")
    | span.after.rlike(r"^[\p{L}\p{N}_]"),
    "after_colon": lambda span: span.before.rlike(r": ?\z"),
    "opens_sentence": lambda span: span.before.rlike(r"(^|[.!?] |\n)\z"),
    "long": lambda span: F.length(span.value) > 24,
}
