"""Text preprocessing for language model training.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise:

* null text is treated as empty, and text is never truncated;
* every input row produces a result, even if its id is null or duplicated, and identical rows produce identical results;
* other columns pass through unchanged, except that an output column overwrites an input column of the same name;
* empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
