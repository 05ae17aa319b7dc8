"""aspectra: aspect analysis of customer review text on Apache Spark.

The library turns raw reviews of local businesses into per-business food and
service ratings.  It joins reviews to businesses, splits reviews into
sentences, tokenizes, tags and lemmatizes them, clusters sentence vectors
bottom-up with Ward linkage into aspects, mines noun and dish phrases, runs
two-stage topic search and rolls sentence sentiment up into ratings.

Every step is a DataFrame transformation that runs on the executors over the
whole input, joins with the lexicon and the polarity list included.

Layout:

* ``aspectra.sources``   - declared schemas, table readers and writers, the raw
  review feed parser.
* ``aspectra.functions`` - Column expressions: text splitting, hashing, vector
  arithmetic and token lookups.
* ``aspectra.operators`` - reusable DataFrame operators (relational, text,
  similarity, clustering, sentiment, models).
* ``aspectra.plans``     - end-to-end jobs that read a folder of tables and
  return a result DataFrame.
* ``aspectra.streaming`` - Structured Streaming jobs over the review feed.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside executor tasks (pandas kernels)
# are shipped by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
