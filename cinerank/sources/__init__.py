"""Readers and writers: project tables, raw text deliveries, CSV datasets and output sinks."""
