"""Prepare text for training language models: filter, deduplicate, scrub, mix, tokenize and format it.

The operators are DataFrame transformations, and ``jobs`` runs them over a directory of tables. An operator that
adds columns overwrites existing columns of the same name and preserves the rest. Nothing else in the library
depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
