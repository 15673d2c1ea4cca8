"""Structured Streaming jobs over the event topic.

Each job reads topic records as a stream, counts every record once (copies
sharing topic, partition and offset are dropped by a stateful
de-duplication), and keeps its result in a changelog written per
micro-batch under the batch id. A checkpoint ties the stream's offsets and
state to that changelog, so a restart continues where it stopped, and a
replayed micro-batch rewrites its own partition instead of adding rows.

State: over files, the de-duplication remembers every record id it has seen,
which grows with the topic. A Kafka subscription needs none of it: pass
``copies=False``. Count state grows only with the number of keys. Configure the
RocksDB state store provider for large state.
"""
