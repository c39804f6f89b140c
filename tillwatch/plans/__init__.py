"""Batch jobs that chain operators and write their output tables to the lake."""
