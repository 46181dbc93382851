"""Prepare text corpora for language-model training: scoring, filtering, deduplication, redaction and packing.

The operators take DataFrames with the columns ``doc_id`` and ``text``; extra columns never affect them, regardless of
name. Null text is always treated as empty. Unless an operator documents otherwise, a *word* is a maximal run of
characters other than the space and U+0009 to U+000D. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
