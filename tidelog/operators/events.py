"""Reading change events out of records.

Two reads of a record value exist:

* the **scrub read** (``read="scrub"``): the value's text with every
  character outside printable ASCII deleted, then parsed. This is what the
  original dashboard endpoints do; framing bytes that happen to be printable
  survive and spoil the parse, and raw non-ASCII letters are lost.
* the **clean read** (``read="clean"``): a framed value is replaced by its body,
  bytes 0x00-0x1F and 0x7F are deleted, and the UTF-8 text is parsed with Unicode kept.

Either way the text must begin (after white space) with one complete JSON
object; text after it is ignored. The parse runs once per record with
``from_json`` into VARIANT members, so JSON types stay exact; all later field
access is variant navigation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import text as T
from ..functions import timeconv as TC
from ..functions.framing import with_unframed
from ..schemas import ENVELOPE_MEMBERS, UNPARSED_COLUMN, envelope_schema

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": UNPARSED_COLUMN,
    "allowSingleQuotes": "false",
}

# Parse states, in the order they are decided.
TOMBSTONE, EMPTY, MALFORMED, PARSED = "tombstone", "empty", "malformed", "object"


def with_text(records: DataFrame, read: str = "clean") -> DataFrame:
    """Adds ``text`` (the text to parse); the clean read also adds ``framed`` and ``schema_id``."""
    if read == "scrub":
        return records.withColumn("text", T.scrub(T.utf8_text(F.col("value"))))
    if read != "clean":
        raise ValueError(f"unknown read {read!r}")
    framed = with_unframed(records, body="_body")
    return framed.withColumn("text", T.without_controls(F.col("_body"))).drop("_body")


def parse_text(df: DataFrame, members: Iterable[str] = ENVELOPE_MEMBERS) -> DataFrame:
    """Adds ``ev`` (struct of VARIANT members) and ``parse_state``."""
    members = tuple(members)
    # The parse runs inside a one-element explode: filters on parsed fields cannot
    # be pushed below a generator, so the optimizer does not copy the parse into
    # pushed-down predicates and every record is parsed exactly once.
    env = F.from_json(F.col("text"), envelope_schema(members), JSON_OPTIONS)
    parsed = df.select("*", F.explode(F.array(env)).alias("_env"))
    state = (
        F.when(F.col("value").isNull(), TOMBSTONE)
        .when(F.col("_env").isNull() | T.is_blank(F.col("text")), EMPTY)
        .when(F.col(f"_env.{UNPARSED_COLUMN}").isNotNull(), MALFORMED)
        .otherwise(PARSED)
    )
    ev = F.when(state == PARSED, F.struct(*[F.col(f"_env.{m}").alias(m) for m in members]))
    return parsed.withColumn("parse_state", state).withColumn("ev", ev).drop("_env")


def read_events(records: DataFrame, read: str = "clean", members: Iterable[str] = ENVELOPE_MEMBERS) -> DataFrame:
    """One row per record: the record's columns, ``text``, ``parse_state`` and ``ev``."""
    return parse_text(with_text(records, read), members)


# ---------------------------------------------------------------------------
# Field accessors over the parsed envelope ``ev``.

def token(ev: str = "ev") -> Column:
    """The event's resume token ``_id._data`` (identifies the event across redeliveries)."""
    return J.as_text(J.member(F.col(f"{ev}._id"), "$._data"))


def operation(ev: str = "ev") -> Column:
    return J.as_text(F.col(f"{ev}.operationType"))


def cluster_seconds(ev: str = "ev") -> Column:
    """``clusterTime.$timestamp.t``: integral number or integer text, else null."""
    return J.as_integer_or_text(J.member(F.col(f"{ev}.clusterTime"), '$["$timestamp"].t'))


def cluster_ordinal(ev: str = "ev") -> Column:
    """``clusterTime.$timestamp.i``: integral number or integer text, else null."""
    return J.as_integer_or_text(J.member(F.col(f"{ev}.clusterTime"), '$["$timestamp"].i'))


def cluster_seconds_strict(ev: str = "ev") -> Column:
    """``clusterTime.$timestamp.t`` only when it is an integral JSON number."""
    return J.as_integer(J.member(F.col(f"{ev}.clusterTime"), '$["$timestamp"].t'))


def wall_ms(ev: str = "ev") -> Column:
    return TC.wall_time_ms(F.col(f"{ev}.wallTime"))


def namespace_db(ev: str = "ev") -> Column:
    return J.as_text(J.member(F.col(f"{ev}.ns"), "$.db"))


def namespace_coll(ev: str = "ev") -> Column:
    return J.as_text(J.member(F.col(f"{ev}.ns"), "$.coll"))


def document_key(ev: str = "ev") -> Column:
    """``documentKey._id.$oid``, the changed document's id."""
    return J.as_text(J.member(F.col(f"{ev}.documentKey"), '$._id["$oid"]'))


def full_document(ev: str = "ev") -> Column:
    return F.col(f"{ev}.fullDocument")


def has_full_document(ev: str = "ev") -> Column:
    return J.is_object(F.col(f"{ev}.fullDocument"))


def doc_member(name: str, ev: str = "ev") -> Column:
    """Member ``name`` of ``fullDocument`` (exact, case-sensitive name)."""
    return J.member(F.col(f"{ev}.fullDocument"), f'$["{name}"]')


def doc_text(name: str, ev: str = "ev") -> Column:
    return J.as_text(doc_member(name, ev))


def doc_id(ev: str = "ev") -> Column:
    """``fullDocument._id.$oid``."""
    return J.as_text(J.member(F.col(f"{ev}.fullDocument"), '$._id["$oid"]'))


ACCESSORS = {
    "token": token,
    "op": operation,
    "t": cluster_seconds,
    "i": cluster_ordinal,
    "wall_ms": wall_ms,
    "db": namespace_db,
    "coll": namespace_coll,
    "document_id": document_key,
    "has_doc": has_full_document,
}


def with_fields(events: DataFrame, *names: str) -> DataFrame:
    """Adds the named standard fields (see ``ACCESSORS``) as columns."""
    return events.select("*", *[ACCESSORS[n]().alias(n) for n in names])


# ---------------------------------------------------------------------------
# Redelivered copies.

def copy_key(token_col: str = "token") -> Column:
    """Key that identifies one event: its token, or for events without a token the
    record itself (topic, partition, offset), so that those count per record."""
    return F.coalesce(
        F.concat(F.lit("t:"), F.col(token_col)),
        F.concat_ws("/", F.lit("r:"), F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")),
    )


def first_copies(events: DataFrame, token_col: str = "token") -> DataFrame:
    """Keeps one row per event: among copies sharing a token, the one with the
    smallest partition, then offset. Events without a token stay one per record.

    Planned as a hash shuffle on the token with a per-partition top-1
    (``WindowGroupLimit``) before the exchange; tokens identify single events, so
    no group is large.
    """
    w = Window.partitionBy("_copy_key").orderBy("partition", "offset", "topic")
    return (
        events.withColumn("_copy_key", copy_key(token_col))
        .withColumn("_copy_rank", F.row_number().over(w))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank", "_copy_key")
    )

