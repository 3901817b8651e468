"""Structured Streaming jobs: continuous silver, a live regional mart,
threshold alerts, upload validation, late-upload counting, incremental
workbook ingest and a keyed silver merge. Every job keeps a checkpoint and
writes per-batch outputs idempotently, so a restart neither loses nor
repeats input."""
