"""Readers and writers: the input tables, CSV and JSON Lines files, saved models."""
