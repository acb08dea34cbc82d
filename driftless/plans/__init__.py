"""End-to-end sync plans: compare, stage changes, validate, publish and report."""
