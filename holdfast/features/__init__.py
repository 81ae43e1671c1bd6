"""The per-customer feature table, its monthly snapshots, and checks on both."""
