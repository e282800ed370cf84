"""Text preprocessing operators for language model training. Nothing else in the library depends on them.

A *document* operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column and returns the
same rows with result columns added. Every operator that adds columns follows this contract:

- Each input row produces exactly one output row, so empty input produces empty output.
- Ids may be null or duplicated. Rows with the same id and text get the same results.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
