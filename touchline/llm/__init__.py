"""Operators that prepare text and embeddings for training language models.

Unless documented otherwise, null text is treated as empty, every input row produces its own result
(including duplicates and rows with a null id), and empty input produces empty output. Operators
that add columns overwrite input columns with the same names and pass all others through.
"""
