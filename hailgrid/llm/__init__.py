"""Text preparation for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.

Unless documented otherwise, operators that add columns pass all other columns through and
overwrite any input column with the same name as an output column.
"""
