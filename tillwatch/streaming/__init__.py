"""Structured Streaming jobs that resume from checkpoints stored in the lake."""
