"""Text corpus preprocessing for language-model training.

Operators take documents as a DataFrame with `doc_id` (an integer) and `text`. Unless documented
otherwise, they preserve all input rows and columns and add their output columns, overwriting input
columns of the same name. Nothing else in the library depends on this package.
"""
