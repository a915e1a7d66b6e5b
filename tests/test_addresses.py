"""Test IP address packing and formatting against Python's ``ipaddress`` module."""

import random
from ipaddress import IPv6Address, ip_address, ip_network
from itertools import product

from cartwright.functions.addresses import (
    format_address,
    format_network,
    network_prefix,
    pack_address,
)
from tests.support.comparison import evaluate


def generate_ip_addresses():
    """Return IPv6 addresses with every zero-group pattern, plus IPv4 and IPv4-mapped samples."""
    rng = random.Random(1)
    addresses = []
    for pattern in product((False, True), repeat=8):
        groups = (
            rng.choice((0x1, 0xA0, 0x100, 0xF00D)) if is_nonzero else 0
            for is_nonzero in pattern
        )
        addresses.append(IPv6Address(b"".join(group.to_bytes(2) for group in groups)))
    for text in ("0.0.0.0", "10.0.100.9", "255.255.255.255"):
        addresses += [ip_address(text), ip_address(f"::ffff:{text}")]
    return addresses


def format_canonical_address(address):
    mapped = getattr(address, "ipv4_mapped", None)
    return address.compressed if mapped is None else f"::ffff:{mapped}"


def packed_or_none(text):
    try:
        return ip_address(text).packed
    except ValueError:
        return None


def test_format_address_returns_canonical_form(spark):
    addresses = generate_ip_addresses()
    actual = evaluate(spark, format_address, [address.packed for address in addresses])
    assert actual == [format_canonical_address(address) for address in addresses]


def test_equivalent_notations_pack_to_same_bytes(spark):
    texts = [
        text
        for addr in generate_ip_addresses()
        for text in (format_canonical_address(addr), addr.exploded, str(addr).upper())
    ]
    assert evaluate(spark, pack_address, texts) == [
        ip_address(text).packed for text in texts
    ]


def test_pack_address_matches_stdlib_on_fuzzed_input(spark):
    # Build random strings from address-like tokens. Most are not valid addresses.
    rng = random.Random(2)
    tokens = [
        "1",
        "ab",
        "FFFF",
        "0",
        "7",
        "c0de",
        "",
        "",
        "12345",
        "g",
        "1.2.3.4",
        "1.2.3.256",
    ]
    texts = [":".join(rng.choices(tokens, k=rng.randint(1, 9))) for _ in range(20_000)]
    expected = [packed_or_none(text) for text in texts]
    assert sum(packed is not None for packed in expected) > 500
    assert evaluate(spark, pack_address, texts) == expected


def test_pack_address_parses_leading_zeros_as_decimal_and_rejects_extra_characters(
    spark,
):
    texts = [
        "010.001.0.09",
        "1.2.3.4:80",
        "1.2.3.0/24",
        "fe80::1%eth0",
        " ::1",
        "",
        None,
    ]
    assert evaluate(spark, pack_address, texts) == [bytes([10, 1, 0, 9]), *[None] * 6]


def test_format_address_returns_null_for_invalid_length(spark):
    assert evaluate(spark, format_address, [b"", b"12345", None]) == [None] * 3


def test_network_prefix_is_24_bits_for_ipv4_and_48_for_ipv6(spark):
    addresses = generate_ip_addresses()
    networks = [
        ip_network((addr, 24 if addr.version == 4 else 48), strict=False)
        for addr in addresses
    ]
    packed = [address.packed for address in addresses]
    actual = evaluate(spark, lambda col: format_network(network_prefix(col)), packed)
    assert actual == [str(network) for network in networks]
