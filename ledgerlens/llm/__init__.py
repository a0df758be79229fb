"""Preparing text corpora for language-model training.

Ten operators over document tables (decontamination, quality, personal data, language, near and
exact duplicates, repeated lines, likelihoods, source mixing, url filtering), each a function
of DataFrames, and ``queries`` that run them over the tables of one data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so they need no copy of it there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
