"""Incremental maintenance: a streaming comment report and idempotent batch merges."""
