"""Batch jobs. Each job reads its inputs from the given directories and overwrites its previous output."""
