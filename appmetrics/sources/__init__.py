"""Typed scans of the four telemetry feeds and the catalogue, and feed sinks."""
