"""Batch jobs for the research pipeline. Each takes a session and paths, and overwrites outputs."""
