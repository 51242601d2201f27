"""Structured Streaming jobs: report lines into observations, and request scoring.
"""
