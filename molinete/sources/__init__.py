"""Readers for trip records and weather data in their source formats."""
