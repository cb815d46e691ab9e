"""The streaming workflow and the jobs that incrementally update stored results as records arrive."""
