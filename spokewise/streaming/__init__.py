"""Streaming jobs that update results incrementally as messages or files arrive.

Results do not depend on how the input is batched or ordered, and late messages are always counted,
so no job uses a watermark. Counts per code, station or time window are kept in Spark's state store.
State that grows with the number of trips is kept in partitioned tables instead: each micro-batch
looks up the stored rows matching its keys, then appends its own rows and any changed results.
Shuffle and write volumes are therefore proportional to the batch size. Replaying a batch after a
restart is idempotent.
"""
