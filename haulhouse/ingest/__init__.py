"""Ingestion of CDC envelopes into topic records, landing files, the raw table and a replica."""
