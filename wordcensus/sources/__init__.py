"""Sources of the wordcensus library."""
