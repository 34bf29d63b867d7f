"""Jobs that prepare text collections for training language models.

Each module holds one operator: a function of DataFrames with its parameters as
arguments. :mod:`tillsight.llm.jobs` applies them to the tables of a data folder.
"""
