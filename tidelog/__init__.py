"""tidelog: Spark jobs over database change-event logs.

The library reads change records (the message-log record layout: binary key and
value, topic, partition, offset, broker timestamp), cleans and parses their JSON
change events, and computes flattened views, audits, aggregates, document state
and streaming feeds as ordinary DataFrame plans.

Layout:

* ``tidelog.functions`` - column expressions (framing, text cleanup, JSON typing, time).
* ``tidelog.sources`` - readers for record logs and the companion tables.
* ``tidelog.operators`` - DataFrame-to-DataFrame building blocks.
* ``tidelog.plans`` - the jobs, one function per query, taking ``(spark, root)``.
* ``tidelog.streaming`` - Structured Streaming versions of the live views.
"""

__version__ = "0.1.0"
