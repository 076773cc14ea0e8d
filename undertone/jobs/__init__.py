"""Batch jobs that read from a source store and write their results to a target store."""
