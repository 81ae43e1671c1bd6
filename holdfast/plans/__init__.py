"""End-to-end batch jobs. Each reads tables by name, writes its outputs and is safe to rerun."""
