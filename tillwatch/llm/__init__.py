"""Operators that prepare a text corpus for training language models.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Unless its docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- duplicate rows produce identical results;
- empty input produces an empty result with the usual output schema;
- output columns overwrite input columns of the same name, and additional input columns are
  never read.

Functions that run inside tasks are pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
