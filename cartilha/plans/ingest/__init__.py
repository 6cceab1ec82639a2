"""Ingestion from the landing folder into Bronze: inspecting, loading and revising deliveries."""
