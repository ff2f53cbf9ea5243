"""Spark analytics for farm drone swarm telemetry."""
