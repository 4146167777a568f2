"""shelfmark: a Spark-native book-catalog engine.

It lands paginated search results and volume files, flattens and validates
them, folds them into one keyed catalog table, and answers reports on that
catalog.  Every step is a DataFrame plan that Catalyst optimizes and Spark
distributes; nothing is collected to the driver.
"""

__all__ = ["schema"]
