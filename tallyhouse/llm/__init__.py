"""Operators that prepare a text corpus for training language models.

=====================  ==================================================================
``token_counts``       Token counts that skip merging for strings proven to be one token
``mixing``             Upsampling and downsampling of sources to match target weights
``simhash``            Near-duplicate texts, by SimHash and a self-join of a binary trie
``embedding_dedup``    Near-duplicate vectors, by p-stable LSH and exact cosine checks
``quality``            A quality classifier on hashed word and subword embeddings
``pseudonyms``         Format-preserving pseudonymization of personal data
``language_model``     An n-gram model in Elias-Fano tries, for scoring texts
``byte_bpe``           Byte-level BPE encoding and decoding as a tree reduction
``substrings``         Substring deduplication against earlier documents
``sketches``           Bottom-k sketches: resemblance, containment, distinct shingles
=====================  ==================================================================

``queries`` applies them to the tables of a data folder. Nothing else in tallyhouse imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies (numpy, pyarrow, etc.) installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
