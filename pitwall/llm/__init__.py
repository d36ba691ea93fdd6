"""Operators that prepare text corpora for training language models.

Each module holds one operator; ``queries`` applies them to stored tables and
``components`` labels the groups that pairs of near duplicates form. Nothing
outside this package depends on it.
"""
