"""Streaming loads, stream-maintained marts and live timing tallies."""
