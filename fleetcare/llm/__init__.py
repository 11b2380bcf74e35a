"""Operators that prepare text corpora for training language models: mixing, de-duplication,
license scans, decontamination, language identification, token files and sharding."""

import sys

from pyspark import cloudpickle

# Python functions of this package travel to the executors with their code, so a cluster needs
# numpy, pyarrow and the like, but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
