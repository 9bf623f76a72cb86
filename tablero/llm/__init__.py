"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (an id, a text and any further columns):
``winnowing``, ``toxicity``, ``personal_data``, ``passages``, ``quality``, ``mixing``, ``lines``,
``pieces``, ``sharding``, ``simhash``, ``filter_audit`` and ``token_counts``. ``conversations`` repairs
tables of chat turns. Unless a docstring says otherwise, a null text counts as an empty one, and the
columns an operator adds replace input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the executors by value, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
