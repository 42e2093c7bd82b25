"""End-to-end batch jobs that read data, apply operators and write to a store. All are safe to rerun."""
