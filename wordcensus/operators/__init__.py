"""Operators of the wordcensus library."""
