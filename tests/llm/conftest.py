"""The shared session for tests of the training-data operations."""

import support

spark = support.spark
data_root = support.data_root
sf001 = support.sf001
