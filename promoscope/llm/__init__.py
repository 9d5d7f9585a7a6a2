"""Training-data operators for large text corpora.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables with production parameters.
Nothing outside this subpackage imports it.
"""
