"""Structured Streaming jobs for the change and completion feeds.

Each job is a class bound to an output folder. `feeds.start` runs it on any stream with any
trigger, and its `read()` returns the current result. The `stream_*` functions run a job over a
stored feed until all available data has been processed.

The feeds can deliver a row arbitrarily late and any number of times, so no job sets a
watermark: previously seen IDs stay in Spark's state store.
"""
