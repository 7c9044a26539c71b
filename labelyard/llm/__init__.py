"""Operators that prepare a text corpus for language model training.

Each operator takes DataFrames and has its own module. `labelyard.llm.jobs` runs them on a directory
of tables with production settings. Nothing else in labelyard depends on this package.

The corpus schema is `doc_id` (a 64-bit integer), `text` and, for source-aware operators, `source`.
Extra columns never affect results. Operators that return input rows pass extra columns through,
overwriting any whose name matches an added column. Null text is treated as an empty string, texts
of any length are processed in full, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need labelyard installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
