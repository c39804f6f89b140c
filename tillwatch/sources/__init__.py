"""Readers and writers for input tables, source files and data lake layers."""
