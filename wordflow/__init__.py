"""wordflow: word counts, table reports and line-stream counts as Spark jobs.

Every public function takes and returns Spark DataFrames (or Columns), so the
work is planned by Catalyst and runs on the executors. ``wordflow.jobs`` binds
the functions to a folder of Parquet tables, one call per report.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python workers may not have this package on their path; the few functions
# that run in Python workers (Arrow-batched UDFs, stream state handlers) are
# shipped with the task by value instead of being imported there by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
