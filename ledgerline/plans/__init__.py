"""Composite jobs: named queries over a source, the export jobs and their command line."""
