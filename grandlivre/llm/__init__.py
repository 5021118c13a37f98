"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this subpackage. Unless documented otherwise:

* a word is a run of characters other than space and U+0009 to U+000D;
* null text is treated as empty, and an empty table produces an empty result;
* text is processed in full, regardless of length;
* added columns overwrite input columns with the same name, and all other columns are preserved.

Intermediate tables are written to the directory set in ``spark.checkpoint.dir``, so losing an
executor only requires recomputation.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
