"""Batch jobs that take DataFrames and a workspace, write their outputs and return a result.

Jobs that modify state take a ``run_key``, such as the schedule slot, as an idempotency key. Rerunning
with the same key resumes an interrupted run without repeating completed work.
"""
