"""Data sources and sinks: landing files, archived tables and the table store."""
