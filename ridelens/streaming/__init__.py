"""Structured Streaming: continuous ingestion of landed trip files and
running reports that stay current while trips arrive."""
