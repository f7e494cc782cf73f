"""Ingestion jobs and reports for daily weather data."""
