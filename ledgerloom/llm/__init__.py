"""Operations for building language-model training data from large text tables.

Each module holds one operator with its own general interface, and a ``run_*``
function that applies it to the tables of a folder. Nothing else in the library
imports this subpackage.
"""
