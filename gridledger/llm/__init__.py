"""Preparation of text corpora for language-model training.

Every module holds one operator: a function from DataFrames to a DataFrame
whose work is partitioned and shuffled by Spark.  ``queries`` applies the
operators to a folder of tables.

Functions that run inside Python workers are sent along with the job, so
executors need the public libraries only, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
