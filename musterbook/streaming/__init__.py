"""Structured Streaming jobs that update their results incrementally as files land.

Each module has a function that takes a stream and returns a ``DataStreamWriter`` you can start with
any trigger, and a job that processes all available data in a landing folder and then stops.

Responses can arrive arbitrarily late, so no watermark could safely evict their state. The jobs
therefore keep state in tables partitioned by week: a micro-batch reads and rewrites only the
affected weeks, so old weeks add no cost. Every write is either keyed or committed under its batch
id, so reprocessing a batch after a restart is idempotent.
"""
