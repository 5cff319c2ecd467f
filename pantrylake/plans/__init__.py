"""Batch jobs that build the data lake layers from the input files and keep them up to date."""
