"""Operators that turn a corpus of documents into training data for language models.

All operators take a DataFrame with a bigint `doc_id` and a string `text`, and handle edge cases consistently:

* Null text is treated as empty, and text is never truncated, regardless of length.
* Every row is a document, including duplicate rows and rows with a null id. Where order matters, documents
  are sorted by id (nulls last), then by their other columns.
* Empty input produces an empty result with the usual schema.
* Extra columns do not affect an operator. Where they are passed through, an output column overwrites any input
  column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
