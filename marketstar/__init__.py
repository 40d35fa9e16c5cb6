"""marketstar: a Spark-native star-schema warehouse for marketplace sales.

Loads raw customer, order, order-line, product and seller extracts into a
star schema on Parquet (with quarantine of bad rows and atomic publishing),
checks keys and value ranges, and answers questions about revenue by region,
category performance, monthly trends and customer value.
"""

__version__ = "0.1.0"
