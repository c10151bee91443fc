"""Streaming jobs that incrementally update tables from file sources.

All state is stored in keyed tables rather than Spark's state store, for two reasons: there is no
cutoff for late data, so the state is as large as the tables themselves; and a skewed source that
sends a third of all lines would bottleneck the single task that owns its key. Each micro-batch is
processed by the batch operators, which pre-aggregate and split hot keys, and each write carries the
batch's label so that replays after a restart are idempotent.

Static inputs, such as the tags, are read as of job startup.
"""
