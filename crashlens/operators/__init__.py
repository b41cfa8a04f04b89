"""Reusable DataFrame transforms (usable with ``DataFrame.transform``)."""
