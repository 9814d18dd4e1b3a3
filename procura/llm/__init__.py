"""Operators that prepare text corpora for language-model training."""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Executors get the functions of this package inside the tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
