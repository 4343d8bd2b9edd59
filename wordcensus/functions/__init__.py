"""Functions of the wordcensus library."""
