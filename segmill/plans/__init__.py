"""End-to-end jobs, each taking input tables, settings and an output directory."""
