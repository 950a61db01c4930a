"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames; ``queries`` applies them to the
stored tables with production settings.  Nothing outside this package needs it.
"""
