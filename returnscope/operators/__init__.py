"""Reusable DataFrame -> DataFrame operators over the raw feeds and the fact."""
