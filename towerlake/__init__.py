"""Spark medallion pipeline for cell-tower readings, with validation, corrections and monitoring."""
