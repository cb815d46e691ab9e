"""Define, validate, preview and batch-run chains of SQL steps."""
