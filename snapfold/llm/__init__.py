"""Operators that prepare text corpora for language-model training.

Each module holds one operator over plain DataFrames:

* ``quality``, ``toxicity``, ``language``, ``urls`` - classifiers fitted on a
  bounded sample of labelled rows and applied to every row;
* ``licenses``, ``decontaminate``                 - passages found by template or
  by benchmark item;
* ``simhash``, ``fingerprints``                   - near copies and text likeness;
* ``packing``, ``shards``                         - fixed-length training sequences.

``queries`` applies each operator to the tables of a folder. The Python code
that runs in tasks ships with them, so executors need only the third-party
libraries (NumPy, PyArrow, xxhash, tokenizers), not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
