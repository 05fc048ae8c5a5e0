"""Structured Streaming jobs: watermarked report statistics and file ingestion."""
