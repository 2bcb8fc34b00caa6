"""Batch jobs that read an input folder and write their results to an output folder."""
