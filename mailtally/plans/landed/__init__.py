"""Jobs that process the platform's landed API responses."""
