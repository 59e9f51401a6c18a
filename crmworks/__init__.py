"""crmworks: CRM data jobs on Spark.

Functions that run inside Python workers (the ordered folds given to
`mapInPandas` and `applyInPandasWithState`) are pickled by value, so executors
need no installed copy of this package to run them.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
