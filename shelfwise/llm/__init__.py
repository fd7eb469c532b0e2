"""Training-data preparation for language models, as Spark jobs over document tables.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` binds them to the tables of a data folder with default parameters.
"""
