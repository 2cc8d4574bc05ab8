"""Declared schemas, reading, typed ingestion, validated loading and committed writes."""
