"""Streaming of the wordcensus library."""
