"""Production jobs: monitoring, telemetry and dashboard refresh."""
