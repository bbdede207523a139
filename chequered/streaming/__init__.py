"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Results can arrive months late and must still be processed, so no job uses a watermark. Each job
converges to exactly the result of its batch counterpart, regardless of row order or batching.
"""
