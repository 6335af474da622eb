"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text`. They read only the columns they reference,
so other columns can have any name. `queries` applies each operator to the tables in a directory.
"""
