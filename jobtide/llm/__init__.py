"""Operators that prepare text corpora for training language models.

Tokenizing, packing, deduplication, personal data, URL lists, language
identification, quoted conversations, nearest neighbours and fingerprints.
Each module holds one operator with its own interface; :mod:`.queries` applies
them to a folder of stored tables. The rest of the library does not depend on
this package.
"""
