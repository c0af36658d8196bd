"""Tables updated incrementally from streams.

A correction can arrive a year late and must still retract the rows it replaces, so there is no watermark,
and state is stored in tables rather than executor memory. Each micro-batch is appended to a log, and only the
affected keys are recomputed, using the same operators as a batch build. Rows are deduplicated, so
replaying a micro-batch after a restart is idempotent.
"""
