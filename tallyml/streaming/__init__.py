"""Structured Streaming jobs: running word counts, top words, census
preparation and scoring, and running evaluation figures.

Each job takes a streaming DataFrame (any append-only source with the
table's columns), a result folder and a checkpoint folder, and returns the
started ``StreamingQuery``. Results are written per micro-batch into
``<table>/batch_id=<n>/attempt=<time>`` folders. A batch that is replayed after
a failure is written again, and readers take its newest attempt, so a query
stopped at any point resumes from its checkpoint without losing or
double-counting rows.
"""
