"""Structured Streaming jobs that update results as files arrive and resume from checkpoints."""
