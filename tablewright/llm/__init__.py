"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Unless an operator documents otherwise, ids are
integers, null text is treated as empty, and output columns overwrite existing columns of the same name.
"""
