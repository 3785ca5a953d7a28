"""Structured Streaming jobs that keep the results current as records are published.

Every job checkpoints its progress in the shared work folder, so a restart
after a stop resumes where it left off without losing or repeating rows.
"""
