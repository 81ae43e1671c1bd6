"""Corpus preprocessing for language-model training: filtering, deduplication, redaction and tokenization.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and a null ``doc_id`` is passed through like any other;
- texts are never truncated, regardless of length;
- duplicate rows each produce their own result, and empty input produces empty output;
- other columns are preserved, but an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
