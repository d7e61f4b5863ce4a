"""marketlens: stock-market and portfolio analytics as Spark DataFrame jobs.

Price feeds become clean daily bars, technical indicators, trade signals,
price boards and chart series; trade ledgers become positions, valuations and
dashboards; wallet ledgers are validated, reconciled and settled. Every
operator takes and returns DataFrames and works on all symbols, users and
accounts at once.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run by Python workers (grouped maps) travel with the task by value,
# so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
