"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``queries`` applies the
operators to whole tables and reduces their outputs to comparable digests.
"""
