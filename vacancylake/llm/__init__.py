"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

All operators follow three conventions. Text is never truncated, regardless of length. Empty input
produces an empty result with the usual schema. An operator that adds columns overwrites existing
columns of the same name and passes all others through unchanged, regardless of their names.
"""
