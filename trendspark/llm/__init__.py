"""Preparing text corpora for language-model training, on Spark.

One module per operator.  Each takes DataFrames and returns DataFrames; the
``queries`` module applies them to whole tables read from a folder.

Code that runs inside tasks is sent along with them, so only the driver needs
this package; executors need numpy, pandas, pyarrow and the libraries that an
operator's module imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
