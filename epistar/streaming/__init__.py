"""Structured Streaming versions of the loading jobs.

Each job watches a folder for new files and keeps a stored table current.
Progress lives in the query's checkpoint folder, so a stopped job resumes
where it left off: the file sink commits each micro-batch exactly once, and
the ``foreachBatch`` writers are idempotent per batch id, so a batch that is
replayed after a failure changes nothing.  Jobs run with ``availableNow``
triggers -- process what has arrived, then stop -- which suits scheduled
runs; pass another trigger to keep them running.  ``files_per_batch`` caps
the files per micro-batch (one file per batch updates the stored table after
every arrival); without it a micro-batch takes files up to a fixed size.
"""
