"""Structured Streaming jobs. Each resumes from its checkpoint and tolerates a replayed batch."""
