"""Restartable batch jobs that read input directories, apply operators and write the results."""
