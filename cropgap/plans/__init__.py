"""Entry points taking (spark, data folder) and the jobs that write their outputs.
"""
