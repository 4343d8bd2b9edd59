"""Operations that prepare text for language-model training: filtering, deduplication, scoring, mixing.

Each module holds one operator that takes and returns DataFrames, and beside it the ready-made
query over a folder of tables. Nothing else in the library imports this package.

Functions of this package that run on executors travel there with their tasks, so executors
need numpy, pandas and pyarrow but no copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
