"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize."""

import sys

from pyspark import cloudpickle

# Pickle this package by value with each task, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
