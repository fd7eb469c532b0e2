"""shelfwise: product catalog and customer review analytics on Spark.

The library loads a semi-structured catalog dump into six normalised tables
(products, reviews, categories, category hierarchy, product memberships and
similar-product links), checks it, and computes reports over the stored tables.
Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions; ``shelfwise.jobs`` wraps each one as a job over a data folder.
"""

__version__ = "0.1.0"
