"""Convert IPv4 and IPv6 addresses between text and packed binary (4 or 16 bytes)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwright.functions.text import is_full_match

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEXTET = r"\p{XDigit}{1,4}"
_FULL_IPV6 = rf"(?:{_HEXTET}:){{6}}(?:{_HEXTET}:{_HEXTET}|{_IPV4})"
_COMPRESSED_IPV6 = rf"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?::(?:(?:{_HEXTET}:){{0,6}}(?:{_HEXTET}|{_IPV4}))?"

_IPV4_MAPPED_PREFIX = bytes(10) + b"\xff\xff"


def pack_address(text: Column) -> Column:
    """Parse an IP address to bytes; null if it has spaces, a port, a zone or a prefix length."""
    hex_digits = F.when(is_full_match(text, _IPV4), _ipv4_to_hex(text))
    return F.unhex(hex_digits.when(_is_ipv6(text), _ipv6_to_hex(text)))


def format_address(packed: Column) -> Column:
    """Format a packed address as dotted-decimal or RFC 5952 text; null unless 4 or 16 bytes."""
    ipv4 = _format_ipv4(packed, (-4, -3, -2, -1))
    is_mapped = packed.substr(1, 12) == F.lit(_IPV4_MAPPED_PREFIX)
    ipv6 = F.when(is_mapped, F.concat(F.lit("::ffff:"), ipv4)).otherwise(
        _format_ipv6(packed)
    )
    return F.when(F.length(packed) == 4, ipv4).when(F.length(packed) == 16, ipv6)


def network_prefix(packed: Column) -> Column:
    """Return the network prefix bytes of a packed address: /24 for IPv4, /48 for IPv6."""
    num_bytes = F.length(packed)
    return F.when(num_bytes == 4, packed.substr(1, 3)).when(
        num_bytes == 16, packed.substr(1, 6)
    )


def format_network(prefix: Column) -> Column:
    """Format a ``network_prefix`` result in CIDR notation."""
    ipv4 = F.concat(_format_ipv4(prefix, (1, 2, 3)), F.lit(".0/24"))
    ipv6 = F.concat(_format_ipv6(F.concat(prefix, F.lit(bytes(10)))), F.lit("/48"))
    return F.when(F.length(prefix) == 3, ipv4).otherwise(ipv6)


def _is_ipv6(text: Column) -> Column:
    """Check for valid IPv6. An IPv4 suffix counts as two hextets, and ``::`` as at least one."""
    hextet_count = F.regexp_count(text, F.lit("[^:]+")) + text.contains(".").cast("int")
    is_compressed = is_full_match(text, _COMPRESSED_IPV6) & (hextet_count < 8)
    return is_compressed | is_full_match(text, _FULL_IPV6)


def _ipv6_to_hex(text: Column) -> Column:
    """Convert a valid IPv6 address to 32 hex digits, expanding ``::`` to zeros."""
    ipv4_suffix = F.when(
        text.contains("."), _ipv4_to_hex(F.substring_index(text, ":", -1))
    )
    hextets = F.regexp_replace(text, r"\d+\.[\d.]+", "")
    left, right = (
        _hextets_to_hex(F.split_part(hextets, F.lit("::"), F.lit(i))) for i in (1, 2)
    )
    return F.overlay(F.lpad(F.concat_ws("", right, ipv4_suffix), 32, "0"), left, 1)


def _ipv4_to_hex(address: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to eight hex digits."""
    octets = (
        F.split_part(address, F.lit("."), F.lit(i)).try_cast("int")
        for i in (1, 2, 3, 4)
    )
    return F.concat(*(F.lpad(F.hex(octet), 2, "0") for octet in octets))


def _hextets_to_hex(hextets: Column) -> Column:
    """Zero-pad each colon-separated hextet to four digits and concatenate them."""
    padded = F.regexp_replace(hextets, r"\p{XDigit}+", "000$0")
    return F.regexp_replace(padded, r"0*(\p{XDigit}{4})(?::|$)", "$1")


def _format_ipv4(packed: Column, byte_positions: tuple[int, ...]) -> Column:
    return F.concat_ws(
        ".", *(F.conv(F.hex(packed.substr(pos, 1)), 16, 10) for pos in byte_positions)
    )


def _format_ipv6(packed: Column) -> Column:
    # Stripping leading zeros empties all-zero hextets, so a run of them becomes a run of colons.
    hextets = (
        F.ltrim(F.hex(packed.substr(pos, 2)), F.lit("0")) for pos in range(1, 16, 2)
    )
    text = F.lower(F.concat_ws(":", F.lit(""), *hextets, F.lit("")))
    # Replace the leftmost longest run (the first with no longer run after it) with a placeholder.
    text = F.regexp_replace(text, r"(:::++)(?!.*\1:)(.*)", "-$2")
    # Restore the remaining zero hextets. Adjacent ones share a colon, so this takes two passes.
    for _ in range(2):
        text = F.replace(text, F.lit("::"), F.lit(":0:"))
    return F.replace(F.trim(text, F.lit(":")), F.lit("-"), F.lit("::"))
