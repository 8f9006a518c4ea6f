"""Preparation of text corpora for training language models.

Every module holds one operator from DataFrames to a DataFrame and a ``run_*`` job that applies it
to a folder of tables. Operators take any table with the columns they name; other columns pass
through, whatever their names.
"""
