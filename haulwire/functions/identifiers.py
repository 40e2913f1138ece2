"""Normalization of UUIDs and network addresses to canonical form. Invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column, let

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}"
_IPV6_GROUPS_PATTERN = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7}"


def parse_uuid(text: ColumnOrName) -> Column:
    """Normalize 32 hex digits to lowercase 8-4-4-4-12 form, accepting hyphens, braces and a ``urn:uuid:`` prefix."""
    digits = F.replace(
        F.btrim(F.regexp_replace(text, r"\Aurn:uuid:", ""), F.lit("{}")), F.lit("-")
    )
    formatted = F.regexp_replace(
        F.lower(digits), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return F.when(digits.rlike(r"\A[0-9a-fA-F]{32}\z"), formatted)


def parse_network(text: ColumnOrName) -> Column:
    """Parse an IP address with an optional prefix length into a struct of ``ip_version`` and ``network``.

    The network is in CIDR notation with its host bits zeroed. IPv6 formatting follows RFC 5952.
    """
    text = F.lower(as_column(text))
    address = F.substring_index(text, "/", 1)
    explicit_prefix = F.regexp_extract(text, r"/([0-9]{1,3})\z", 1).try_cast("int")

    def build_network(
        version: int, groups: Column, num_groups: int, group_bits: int
    ) -> Column:
        prefix = F.coalesce(explicit_prefix, F.lit(num_groups * group_bits))

        def clear_host_bits(group: Column, index: Column) -> Column:
            host_bits = F.least(
                F.greatest((index + 1) * group_bits - prefix, F.lit(0)),
                F.lit(group_bits),
            )
            return (group - group % F.pow(2.0, host_bits).cast("int")).cast("string")

        masked_groups = F.transform(groups, clear_host_bits)
        formatted = (
            F.array_join(masked_groups, ".")
            if version == 4
            else _compress_ipv6(masked_groups)
        )
        result = F.struct(
            F.lit(version).alias("ip_version"),
            F.concat_ws("/", formatted, prefix).alias("network"),
        )
        return F.when(
            (F.array_size(groups) == num_groups) & (prefix <= num_groups * group_bits),
            result,
        )

    ipv4 = build_network(4, F.split(address, r"\.").cast("array<int>"), 4, 8)
    ipv6 = build_network(6, _parse_ipv6_groups(address), 8, 16)
    network = F.when(address.rlike(rf"\A{_IPV4_PATTERN}\z"), ipv4).otherwise(ipv6)
    return F.when(text.rlike(r"\A[^/]++(?:/[0-9]{1,3})?\z"), network).cast(
        "struct<ip_version: int, network: string>"
    )


def _parse_ipv6_groups(address: Column) -> Column:
    def expand_groups(hex_address: Column) -> Column:
        left, right = (
            F.array_remove(
                F.split(F.split_part(hex_address, F.lit("::"), F.lit(n)), ":"), ""
            )
            for n in (1, 2)
        )
        num_omitted = F.when(
            hex_address.contains("::"),
            F.greatest(8 - F.size(left) - F.size(right), F.lit(1)),
        ).otherwise(0)
        groups = F.transform(
            F.concat(left, F.array_repeat(F.lit("0"), num_omitted), right),
            lambda g: F.conv(g, 16, 10),
        )
        return F.when(
            hex_address.rlike(
                rf"\A(?:{_IPV6_GROUPS_PATTERN})?(?:::(?:{_IPV6_GROUPS_PATTERN})?)?\z"
            ),
            groups.cast("array<int>"),
        )

    # The last two groups may be written as an IPv4 address.
    octets = F.split(F.substring_index(address, ":", -1), r"\.").cast("array<int>")
    converted_address = F.regexp_replace(
        address,
        r"[^:]+\z",
        F.format_string("%x%02x:%x%02x", *(octets[n] for n in range(4))),
    )
    return let(
        F.when(address.rlike(rf":{_IPV4_PATTERN}\z"), converted_address).otherwise(
            address
        ),
        expand_groups,
    )


def _compress_ipv6(groups: Column) -> Column:
    """Format an IPv6 address, replacing the longest run of two or more zero groups (the first if tied) with ``::``."""

    def compress_zeros(padded: Column) -> Column:
        zero_runs = (":0" * length + ":" for length in range(8, 1, -1))
        candidates = (
            F.when(
                padded.contains(run), F.regexp_replace(padded, rf"\A(.*?){run}", "$1::")
            )
            for run in zero_runs
        )
        return F.regexp_replace(
            F.coalesce(*candidates, padded), r"\A:(?!:)|(?<!:):\z", ""
        )

    hex_groups = F.transform(groups, lambda group: F.lower(F.conv(group, 10, 16)))
    return let(
        F.concat(F.lit(":"), F.array_join(hex_groups, ":"), F.lit(":")), compress_zeros
    )
