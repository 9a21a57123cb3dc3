"""Batch jobs: each reads tables from paths, chains operators and writes to one output folder."""
