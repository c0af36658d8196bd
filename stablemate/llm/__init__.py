"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Operators take a DataFrame and append their output columns. Input columns pass through regardless of name,
unless they share a name with an output column, which overwrites them. :mod:`stablemate.llm.queries`
applies each operator to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks; executors only need the third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
