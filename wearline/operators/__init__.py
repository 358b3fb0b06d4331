"""DataFrame-to-DataFrame operators on fleet telemetry."""
