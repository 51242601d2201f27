"""DataFrame operators: ingest, lookups, reports, ranking, order statistics, features,
models, metrics, explanations, prediction requests and the explorer.
"""
