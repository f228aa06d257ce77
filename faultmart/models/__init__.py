"""Statistical models fitted to the failure records."""
