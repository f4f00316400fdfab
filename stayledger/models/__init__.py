"""Models trained on historical stays, orders and payments.

Every model is fitted in Spark on the full dataset. State that grows with the data, such as
per-guest or per-hotel statistics, stays in DataFrames; only a fixed number of weights or centroids
is collected to the driver.
"""
