"""Operators that prepare document collections for language-model training.

Every operator takes DataFrames and returns DataFrames. It reads only the
columns named in its arguments, so further columns of the input never matter.
``queries`` applies each operator to the tables of a data folder.
"""
