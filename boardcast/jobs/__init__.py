"""Batch jobs that read a source and publish an output."""
