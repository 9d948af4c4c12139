"""Locating a file stream source."""

from __future__ import annotations


def stream_location(path: str) -> str:
    """Path of a stream over ``path``, a Parquet file or a folder of them.

    A file stream takes a single file only where a pattern finds it.  The pattern
    made here matches ``path`` alone, whichever of the two it is.  A path that ends
    in a pattern stays as it is."""
    trimmed = path.rstrip("/")
    return trimmed if trimmed[-1:] in "*?]}" else f"{trimmed[:-1]}[{trimmed[-1]}]"
