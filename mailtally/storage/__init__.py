"""Storage layer: persistent tables and the cluster's shared scratch directory."""
