"""Readers of the archive tables and the manifest store, and writers of delivered files."""
