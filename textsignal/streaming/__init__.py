"""Restartable stream jobs over files arriving in a folder.

Each job reads its source with Structured Streaming and a checkpoint, so a stop
and restart resumes after the last committed micro-batch. Jobs whose result per
key depends on every row of that key (daily counts, daily documents,
per-document predictions) append each micro-batch to a store folder named by
its batch id (a replayed batch overwrites its own folder) and then recompute only
the months the batch touched, from everything stored, with dynamic partition
overwrite (month partitions keep the number of folders small; results stay per day). Repeated rows, late rows and replayed batches therefore change nothing
they should not.
"""
