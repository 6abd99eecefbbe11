"""The space-weather jobs, composed from operators and functions."""
