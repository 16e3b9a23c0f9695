"""Pipelines that span several layers: rebuilds, scheduled runs and repairs."""
