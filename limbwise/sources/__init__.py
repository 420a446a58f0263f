"""Readers for sample tables, archives of profile files and exchange CSV text."""
