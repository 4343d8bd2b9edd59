"""Plans of the wordcensus library."""
