"""Incremental jobs: batch merges and Structured Streaming over the arriving visit feed."""
