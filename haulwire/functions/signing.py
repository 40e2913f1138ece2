"""HMAC-SHA256 (RFC 2104) and name-based UUIDs, implemented with Spark's built-in hash functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column

_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def signing_key(secret: ColumnOrName) -> Column:
    """Derive the inner and outer padded HMAC keys from a secret. Compute them once per secret, not per message."""
    secret_bytes = as_column(secret).cast("binary")
    key = F.when(
        F.length(secret_bytes) > _BLOCK_BYTES, F.unhex(F.sha2(secret_bytes, 256))
    ).otherwise(secret_bytes)
    block = F.rpad(key, _BLOCK_BYTES, F.lit(b"\0"))
    return F.struct(
        _xor_bytes(block, _INNER_PAD).alias("inner"),
        _xor_bytes(block, _OUTER_PAD).alias("outer"),
    )


def _xor_bytes(block: Column, mask: int) -> Column:
    """XOR each byte with ``mask`` using a Latin-1 translation table, since Spark has no XOR for binary columns."""
    # ``translate`` drops characters mapped to NUL, so map to a placeholder and replace it afterwards.
    nul_placeholder = chr(256)
    source_chars = "".join(chr(byte) for byte in range(256))
    target_chars = "".join(chr(byte ^ mask) for byte in range(256)).replace(
        "\0", nul_placeholder
    )
    translated = F.translate(F.decode(block, "ISO-8859-1"), source_chars, target_chars)
    return F.encode(
        F.replace(translated, F.lit(nul_placeholder), F.lit("\0")), "ISO-8859-1"
    )


def hmac_sha256(key: ColumnOrName, message: ColumnOrName) -> Column:
    """Return the lowercase hex HMAC of a UTF-8 message, using a key from :func:`signing_key`."""
    key = as_column(key)
    inner_digest = F.sha2(
        F.concat(key["inner"], as_column(message).cast("binary")), 256
    )
    return F.sha2(F.concat(key["outer"], F.unhex(inner_digest)), 256)


def stable_uuid(namespace: str, name: ColumnOrName) -> Column:
    """Generate a deterministic version 8 UUID, so task retries and reruns produce the same IDs."""
    digest = F.sha2(
        F.concat(F.lit(f"{namespace}:"), as_column(name).cast("string")), 256
    )
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
