"""Operators that turn a raw text corpus into training data for language models.

All operators follow the same conventions. Ids are integers, and null text is treated as empty.
Only the specified columns are read, so other columns may have any name. Empty input produces
empty output. Intermediate tables are written to the cluster's shared storage so they survive
executor loss. Nothing else in the library depends on this package.
"""
