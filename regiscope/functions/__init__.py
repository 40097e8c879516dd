"""Column expressions used by the workflows, all native Spark expressions."""
