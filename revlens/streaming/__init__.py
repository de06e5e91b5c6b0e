"""Structured Streaming versions of the incremental reports.

Each stream reads a table folder as new files arrive, keeps its progress and
state in a checkpoint folder, and writes its current result to a table folder:

* running aggregates (class balance, word counts, recent positive reviews,
  check-in modes) keep their groups in the state store and write only the
  groups each micro-batch changed, one folder per batch, merged on read by
  keeping each group's latest row; a batch committed before a restart is not
  written again;
* the trending report keeps its per-business counts in the state store, emits
  only businesses above the cut-off whose counts changed, and rewrites the
  report table from them after every micro-batch;
* row-wise streams (recent check-ins per row, scores of arriving reviews)
  append to a file sink, which commits each batch exactly once.

There is no event-time watermark: recency is measured against a fixed as-of
date, so a late row counts exactly as if it had arrived on time.
"""
