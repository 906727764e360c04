"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own interface; ``jobs`` holds the named
jobs that apply the operators to whole tables of a folder.  Nothing else in the
library imports this package.
"""
