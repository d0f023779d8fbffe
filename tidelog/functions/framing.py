"""Schema-registry framing of record values.

A framed value is laid out as: one zero byte, a four-byte big-endian schema id,
the body length as a zigzag-encoded base-128 varint (low group first), then the
body. A value counts as framed only when the decoded varint equals the number of
bytes that follow it, so plain JSON values (which start with ``{`` or junk) pass
through unchanged.

:func:`with_unframed` is a chain of projections, each step computed once per
row from the previous one: the hex of the first ten bytes, the five varint
groups, the varint width, the decoded length, and finally the three outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A body held in a Spark binary value is below 2**31 bytes, so its zigzag length
# needs at most 5 varint groups of 7 bits; further ones can only pad it with zeros.
MAX_VARINT_BYTES = 5
HEADER_BYTES = 5  # zero byte + 4-byte schema id

_TMP = ["_fh", "_fw", "_flen"] + [f"_fg{k}" for k in range(MAX_VARINT_BYTES)]


def with_unframed(df: DataFrame, value: str = "value", framed: str = "framed", schema_id: str = "schema_id",
                  body: str = "body") -> DataFrame:
    """Adds ``framed`` (boolean; null for a null value), ``schema_id`` (int, null
    when unframed) and ``body`` (the payload after the header, or the value
    itself when unframed) for the binary column ``value``."""
    v = F.col(value)
    out = df.withColumn("_fh", F.hex(F.substring(v, 1, HEADER_BYTES + MAX_VARINT_BYTES)))
    groups = []
    for k in range(MAX_VARINT_BYTES):
        start = 2 * (HEADER_BYTES + k) + 1
        piece = F.substring(F.col("_fh"), start, 2)
        groups.append(F.when(F.length(F.col("_fh")) >= start + 1, F.conv(piece, 16, 10).cast("int")).alias(f"_fg{k}"))
    out = out.select("*", *groups)
    g = [F.col(f"_fg{k}") for k in range(MAX_VARINT_BYTES)]
    # varint width: position of the first group without the continuation bit
    width = F.when(g[0] < 128, 1)
    for k in range(1, MAX_VARINT_BYTES):
        width = width.when(g[k] < 128, k + 1)
    padding = F.regexp_extract(F.hex(F.substring(v, HEADER_BYTES + MAX_VARINT_BYTES + 1, 2**31 - 1)), "^(?:80)*+00", 0)
    padded = F.when((g[MAX_VARINT_BYTES - 1] >= 128) & (F.substring(F.col("_fh"), 1, 2) == "00") & (padding != ""), MAX_VARINT_BYTES + F.length(padding) / 2)
    out = out.withColumn("_fw", F.coalesce(width, padded.cast("int")))
    raw = F.lit(0).cast("bigint")
    for k in range(MAX_VARINT_BYTES):
        part = F.shiftleft(g[k].bitwiseAND(127).cast("bigint"), 7 * k)
        raw = raw + F.when(F.col("_fw") > k, part).otherwise(F.lit(0).cast("bigint"))
    # zigzag decoding of the raw varint: (raw >>> 1) xor -(raw & 1)
    out = out.withColumn("_flen", F.shiftright(raw, 1).bitwiseXOR(-(raw.bitwiseAND(1))))
    size = F.length(v)
    matches = (
        (size >= HEADER_BYTES + 1)
        & (F.substring(F.col("_fh"), 1, 2) == "00")
        & F.col("_fw").isNotNull()
        & (F.col("_flen") == size - HEADER_BYTES - F.col("_fw"))
    )
    out = out.withColumn(framed, F.when(v.isNotNull(), F.coalesce(matches, F.lit(False))))
    unsigned_id = F.conv(F.substring(F.col("_fh"), 3, 8), 16, 10).cast("bigint")
    signed_id = F.when(unsigned_id >= 2**31, unsigned_id - 2**32).otherwise(unsigned_id).cast("int")
    out = out.select(
        "*",
        F.when(F.col(framed), signed_id).alias(schema_id),
        F.when(F.col(framed), F.substring(v, F.col("_fw") + (HEADER_BYTES + 1), size)).otherwise(v).alias(body),
    )
    return out.drop(*_TMP)


def frame(body: Column, schema_id: Column) -> Column:
    """Inverse of :func:`with_unframed`: ``00 | id (4 bytes, big-endian) | zigzag varint(len) | body``."""
    zig = F.length(body).cast("bigint") * 2
    groups = []
    for k in range(MAX_VARINT_BYTES):
        low = F.shiftright(zig, 7 * k).bitwiseAND(127)
        more = F.shiftright(zig, 7 * (k + 1)) > 0
        byte = F.when(more, low.bitwiseOR(128)).otherwise(low)
        present = F.lit(True) if k == 0 else (F.shiftright(zig, 7 * k) > 0)
        groups.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    id_hex = F.lpad(F.hex(schema_id.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0")
    return F.concat(F.unhex(F.concat(F.lit("00"), id_hex, *groups)), body)
