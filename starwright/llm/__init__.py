"""Operators that prepare a text corpus for training language models.

All operators process full texts of any length and treat null text as empty. Empty input produces
empty output. Unreferenced columns are dropped, or passed through unchanged by operators that filter
or rewrite documents, so input column names cannot collide with an operator's own.

Task code is pickled by value and shipped with the job. Executors need NumPy, Arrow and the other
dependencies of the ``llm`` extra, but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
