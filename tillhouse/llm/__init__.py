"""Operators that turn a text corpus into training data for language models.

``chat``             validate conversations and format them with loss masks
``quality``          score document quality with ordinal regression
``toxicity``         score toxicity with a lexicon that tolerates misspellings
``decontamination``  detect benchmark questions, even with altered numbers, names and units
``licenses``         detect license notices
``extraction``       extract the main content of web pages
``simhash``          fingerprint documents and find similar fingerprints
``jaccard``          cluster near-duplicates by exact Jaccard similarity
``pieces``           encode and decode with a SentencePiece model
``packing``          pack token ids into fixed-length sequences
``jobs``             apply each of the above to the tables in a data directory

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
