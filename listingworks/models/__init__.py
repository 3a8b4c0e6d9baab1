"""Statistical models fitted on cleaned listings."""
