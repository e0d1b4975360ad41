"""Operators for preparing language-model training data from a large text corpus.

Includes filtering (``toxicity``, ``quality``, ``language``, ``licenses``), duplicate detection
(``near_duplicates``, ``passages``, ``embeddings``, ``spotsigs``), source mixing (``mixing``) and
tokenization (``bpe``). The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed. Executor-side code imports individual
# names, since pickling a whole module would pull in its imports from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
