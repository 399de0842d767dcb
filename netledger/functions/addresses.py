"""Column expressions for IP addresses and prefixes.

Spark has no 128-bit integer type, so a prefix is stored as its network bits, a string of '0' and '1'.
The prefix length is then the string's length, and its supernets are the string's leading substrings.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from netledger.functions.arrays import bind_value
from netledger.functions.text import is_full_match, strip

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_HEXTET = "[0-9a-fA-F]{1,4}"
_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6 = f"{_HEXTET}(?::{_HEXTET}){{7}}|(?!(?::*+[^:]++){{8}}){_HEXTETS}::{_HEXTETS}"


def address_bit_length(ip_version: Column) -> Column:
    """Return the address length in bits for the IP version."""
    return F.when(ip_version == 4, 32).when(ip_version == 6, 128)


def is_valid_address(address: Column | str, ip_version: Column) -> Column:
    """Check for dotted-decimal IPv4 (no leading zeros) or IPv6 (at most one '::', no embedded IPv4 or zone ID)."""
    return F.when(ip_version == 4, is_full_match(address, _IPV4)).when(
        ip_version == 6, is_full_match(address, _IPV6)
    )


def ipv4_number(address: Column | str) -> Column:
    """Return the unsigned 32-bit value of an IPv4 address, or null if it is invalid."""
    octets = (F.split(address, r"\.")[index].cast("long") for index in range(4))
    return F.when(
        is_full_match(address, _IPV4),
        reduce(lambda acc, octet: acc * 256 + octet, octets),
    )


def _ipv6_to_hex(address: Column) -> Column:
    def pad_and_join_hextets(side: Column) -> Column:
        hextets = F.regexp_extract_all(side, F.lit("[^:]+"), 0)
        return F.array_join(
            F.transform(hextets, lambda hextet: F.lpad(hextet, 4, "0")), ""
        )

    def expand_compressed_zeros(sides: Column) -> Column:
        tail = F.coalesce(F.get(sides, 1), F.lit(""))
        return F.concat(F.rpad(sides[0], 32 - F.length(tail), "0"), tail)

    return bind_value(
        F.transform(F.split(address, "::"), pad_and_join_hextets),
        expand_compressed_zeros,
    )


def address_to_hex(address: Column, ip_version: Column) -> Column:
    """Return the address as 8 or 32 lowercase hex digits, or null if it is invalid for its IP version."""
    digits = F.when(
        ip_version == 4, F.lpad(F.hex(ipv4_number(address)), 8, "0")
    ).otherwise(_ipv6_to_hex(address))
    return F.when(is_valid_address(address, ip_version), F.lower(digits))


def _convert_base(digits: Column | str, from_base: int, to_base: int) -> Column:
    word_width = {2: 32, 16: 8}
    words = F.regexp_extract_all(digits, F.lit(f".{{{word_width[from_base]}}}"), 0)
    converted = F.transform(
        words,
        lambda word: F.lpad(F.conv(word, from_base, to_base), word_width[to_base], "0"),
    )
    return F.lower(F.array_join(converted, ""))


def parse_prefix(prefix: Column | str, ip_version: Column) -> Column:
    """Trim and parse a CIDR prefix into a struct of ``verdict`` and, if valid, its network ``bits``.

    ``verdict`` is 'malformed', 'unaligned' (host bits are set), or 'valid'.
    """

    def parse_parts(parts: Column) -> Column:
        length = F.when(
            (F.size(parts) == 2) & is_full_match(F.get(parts, 1), "[0-9]{1,3}"),
            F.get(parts, 1).try_cast("int"),
        )
        address = _convert_base(address_to_hex(parts[0], ip_version), 16, 2)
        return F.struct(address.alias("address"), length.alias("length"))

    def validate_prefix(parsed: Column) -> Column:
        address = parsed["address"]
        length = parsed["length"]
        is_aligned = F.when(
            length <= F.length(address), ~F.substr(address, length + 1).contains("1")
        )
        verdict = (
            F.when(is_aligned, "valid")
            .when(~is_aligned, "unaligned")
            .otherwise("malformed")
        )
        return F.struct(
            verdict.alias("verdict"),
            F.when(is_aligned, F.left(address, length)).alias("bits"),
        )

    return bind_value(
        bind_value(F.split(strip(prefix), "/"), parse_parts), validate_prefix
    )


def first_address_hex(bits: Column | str, ip_version: Column) -> Column:
    """Return the lowest address in a prefix as hex digits."""
    return _convert_base(F.rpad(bits, address_bit_length(ip_version), "0"), 2, 16)


def last_address_hex(bits: Column | str, ip_version: Column) -> Column:
    """Return the highest address in a prefix as hex digits."""
    return _convert_base(F.rpad(bits, address_bit_length(ip_version), "1"), 2, 16)


def _format_ipv4(digits: Column) -> Column:
    octets = F.regexp_extract_all(digits, F.lit(".."), 0)
    return F.array_join(F.transform(octets, lambda octet: F.conv(octet, 16, 10)), ".")


def _format_ipv6(digits: Column) -> Column:
    hextets = F.regexp_replace(
        F.array_join(F.regexp_extract_all(digits, F.lit(".{4}"), 0), ":"),
        r"\b0{1,3}",
        "",
    )
    # Alternatives are tried in order, so this matches the longest run of zero hextets, or the leftmost on a tie.
    longest_run = "|".join(
        rf".*?(?=\b0(?::0){{{length - 1}}}\b)" for length in range(8, 1, -1)
    )
    return F.regexp_replace(
        F.regexp_replace(hextets, rf"\A({longest_run})0(?::0\b)+", "$1::"),
        ":{3,}",
        "::",
    )


def format_prefix(bits: Column | str, ip_version: Column) -> Column:
    """Format a prefix in canonical CIDR notation, following RFC 5952 for IPv6."""
    address = bind_value(
        first_address_hex(bits, ip_version),
        lambda digits: F.when(ip_version == 4, _format_ipv4(digits)).otherwise(
            _format_ipv6(digits)
        ),
    )
    return F.concat(address, F.lit("/"), F.length(bits).cast("string"))


def split_address_cell(cell: Column | str) -> Column:
    """Split a comma-separated address cell into trimmed, lowercase, non-empty items with markup removed."""
    items = F.split(F.lower(F.regexp_replace(cell, "<[^>]*>", "")), ",")
    return F.array_remove(F.transform(items, strip), "")
