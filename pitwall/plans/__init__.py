"""The jobs: loads, weekly pipeline, marts, reports, analytics, checks and models."""
