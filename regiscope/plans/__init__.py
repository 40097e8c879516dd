"""The register workflows composed from the operators, and the scheduled jobs."""
