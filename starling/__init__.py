"""Starling: a Spark-native product-review recommender.

From a raw review feed and an onboarding log, starling derives a product
catalog and a rating table, picks popular products to show new users, turns
their answers into ratings, normalizes ratings by user mean, and recommends
products two ways: ALS matrix factorization and nearest neighbours over users'
category interests.  Every step is a DataFrame -> DataFrame function that runs
distributed on Spark; the jobs in ``starling.plans`` write the tables.
"""

__version__ = "0.1.0"
