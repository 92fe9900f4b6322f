"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
needed, ``source``) and returns a DataFrame.  Functions that run inside Spark
tasks travel with the tasks, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
