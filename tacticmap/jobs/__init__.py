"""End-to-end batch jobs that read inputs, quarantine invalid rows and write outputs."""
