"""pairflow: key/value analytics on Spark DataFrames.

Flat maps and reductions by key (built-in, Column-expression or Python),
reproducible order-dependent folds, digit and letter frequency profiles of
integer columns, streaming keyed state, ingestion with quarantine, and
analytics over timed benchmark runs.  Every operator is a function from
DataFrame to lazy DataFrame; nothing runs at import and no session is made.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions handed to Spark (UDFs, mapInArrow bodies, user reducers)
# are shipped by value, so executors need not have pairflow installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
