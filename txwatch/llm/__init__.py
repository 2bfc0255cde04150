"""Preparation of training text: deduplication, filtering, tokenization, scoring."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
