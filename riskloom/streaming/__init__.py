"""Structured Streaming jobs. Each checkpoints to its output directory and resumes from that checkpoint."""
