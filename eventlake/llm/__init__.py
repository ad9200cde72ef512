"""Preparation of text corpora for language-model training.

Operators take a ``documents`` DataFrame (``doc_id, text, ...``) and return a
DataFrame; ``queries`` holds ready-made jobs over a folder of tables.

Functions that run on executors are pickled by value, so executors need the
third-party libraries they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
