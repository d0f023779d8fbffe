"""Frame removal: boundary lengths of the varint, schema ids, and the round trip."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tidelog.functions.framing import frame, with_unframed
from tidelog.operators import events as E
from tidelog.schemas import RECORD_SCHEMA

from . import model


def zigzag_varint(n: int) -> bytes:
    z = n * 2
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def payload(size: int) -> bytes:
    # A made-up change event padded to exactly ``size`` bytes.
    base = {"operationType": "insert", "pad": ""}
    text = json.dumps(base, separators=(",", ":"))
    base["pad"] = "x" * (size - len(text))
    out = json.dumps(base, separators=(",", ":")).encode()
    assert len(out) == size
    return out


# (payload bytes, schema id, expected varint hex)
BOUNDARIES = [(40, 1, "50"), (64, 1, "8001"), (500, 1, "e807"), (500, 65, "e807"), (2111, 1, "fe20"),
              (2112, 1, "8021"), (8127, 1, "fe7e"), (8128, 1, "807f"), (9000, 1, "d08c01")]


def test_varint_encoding_of_the_boundaries():
    for size, _, hexed in BOUNDARIES:
        assert zigzag_varint(size).hex() == hexed


def test_every_boundary_is_recovered(spark):
    rows = []
    for k, (size, sid, _) in enumerate(BOUNDARIES):
        value = b"\x00" + sid.to_bytes(4, "big") + zigzag_varint(size) + payload(size)
        rows.append((None, value, "t", 0, k, None, 0))
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    out = with_unframed(df).orderBy("offset").collect()
    for r, (size, sid, _) in zip(out, BOUNDARIES):
        assert r.framed is True
        assert r.schema_id == sid
        assert bytes(r.body) == payload(size)
    parsed = E.read_events(df, members=("operationType",)).select(E.operation().alias("op")).collect()
    assert all(p.op == "insert" for p in parsed)


def test_unframed_values_pass_unchanged(spark):
    values = [None, b"", b"{}", b"\x00", b"\x00\x00\x00\x00\x01", b"\x00\x00\x00\x00\x01\x04ab",
              b"\x00\x00\x00\x00\x01\x06abc", b"x{\"a\": 1}", b"\x00\x00\x00\x00\x01\x80"]
    rows = [(None, v, "t", 0, k, None, 0) for k, v in enumerate(values)]
    out = with_unframed(spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("offset").collect()
    for r, v in zip(out, values):
        expected = model.unframe(v)
        assert (r.framed, r.schema_id, None if r.body is None else bytes(r.body)) == expected


def test_reframing_the_body_gives_the_value_back(spark, small_root):
    from tidelog.sources import read_records

    df = with_unframed(read_records(spark, small_root)).where(F.col("framed"))
    back = df.select("value", frame(F.col("body"), F.col("schema_id")).alias("again"))
    assert back.where(F.col("value") != F.col("again")).count() == 0
    assert back.count() > 0


@pytest.mark.parametrize("sid", [-1, 2**31 - 1, 99])
def test_schema_id_is_signed_big_endian(spark, sid):
    value = b"\x00" + sid.to_bytes(4, "big", signed=True) + zigzag_varint(2) + b"{}"
    df = spark.createDataFrame([(None, value, "t", 0, 0, None, 0)], RECORD_SCHEMA)
    assert with_unframed(df).first().schema_id == sid
