"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library depends on this package. All document operators read the columns
``doc_id`` and ``text`` and handle edge cases the same way:

- Rows with a null ``doc_id`` are dropped.
- Rows are deduplicated by ``doc_id``, keeping the lexicographically greatest text.
- Null text is treated as an empty string. Long texts are never truncated.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed. Task code must
# import names from its sibling modules, never the modules themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
