"""Prepare text corpora for training language models: clean, deduplicate, score, mix, reorder, shard and tokenize.

Operators take and return DataFrames. Unless documented otherwise:

- operators read only the specified columns, so other columns may have any name;
- ids are integers and may be null or duplicated: each input row produces its own output row;
- null text is treated as an empty string, and text is never truncated;
- empty input produces empty output.

Intermediate results are stored as tables under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
