"""Streaming jobs that update result tables as files arrive and resume from their checkpoints."""
