"""Runnable queries and batch jobs over a folder of raw tables."""
