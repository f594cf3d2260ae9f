"""Data sources and storage: feeds, CSV files and stored tables."""
