"""Preparation of text corpora for language-model training.

Each module holds one operator on tables of documents, pages or vectors;
``queries`` applies them to the landed tables of a folder. Nothing outside
this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks carry these modules' functions with them, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
