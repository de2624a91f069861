"""Streaming jobs that incrementally update tables as files arrive.

Corrections can arrive arbitrarily late, so no watermark is safe and Spark's state store would grow without
bound. State is kept in warehouse tables instead. Each micro-batch is pre-aggregated before the shuffle and
merged with the stored rows for its keys, and only those rows are written, as a patch. Every merge is
idempotent and order-independent, which makes restarts and replays safe.
"""
