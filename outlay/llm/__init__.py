"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``; pages have ``page_id``, ``url`` and ``html``. All
operators handle edge cases as follows, and each module documents any additional rules:

* Null text is treated as empty, and text is never truncated.
* Ids may be null or duplicated. Reports return one row per input row, with that row's id.
* Extra columns are ignored by reports and passed through by filters, regardless of their names.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
