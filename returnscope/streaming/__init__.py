"""Structured Streaming jobs over the raw feeds.

Each job reads a folder the feed lands in, keeps its running state in the
streaming checkpoint, and commits every micro-batch as a new version of a
published table (version = batch id + 1). A retried batch finds its version
already committed and writes nothing; a stopped job restarts from its
checkpoint without losing or double counting rows.
"""
