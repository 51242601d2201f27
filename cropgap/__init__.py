"""cropgap: commodity price analytics on Spark.

Cleans seasonal crop price and arrival reports into one long observation
table, measures how far market prices sit from the minimum support price
(MSP), summarises that gap, trains and compares MLlib price models, scores
new requests, explains the primary model and serves explorer queries.
Everything is a DataFrame transformation that runs on a cluster.
"""

__version__ = "0.1.0"
