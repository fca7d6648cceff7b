"""Modelling jobs: anchor estimation, risk scoring, product clustering and seller ratings.

They follow the same calling convention as ``salesgap.plans``. All work that scales with the data
runs in Spark; only coefficients and centroids are handled on the driver.
"""
