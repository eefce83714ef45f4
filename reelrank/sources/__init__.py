"""Readers with declared schemas, cleaning steps, file formats and the embedding store."""
