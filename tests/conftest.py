"""Fixtures for the library tests, defined in support.py so other test folders can share them."""

import support

spark = support.spark
data_root = support.data_root
sf001 = support.sf001
odd = support.odd
