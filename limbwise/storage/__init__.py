"""Storage and safe updates for job outputs and intermediate data."""
