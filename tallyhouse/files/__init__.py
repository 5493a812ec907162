"""A store of uploaded files: validation, ingestion, bulk download and history."""
