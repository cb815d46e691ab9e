"""Output storage with atomic commits, so readers never see a failed or duplicate write."""
