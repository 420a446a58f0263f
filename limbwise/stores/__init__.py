"""Persistent tables that are incrementally loaded, updated or aggregated in batches."""
