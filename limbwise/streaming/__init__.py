"""Structured Streaming jobs that keep tables current as data arrives."""
