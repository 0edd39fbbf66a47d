"""Batch jobs that maintain tables in an output directory and return the stored data.

If no output directory is given, a job uses a new one under the shared checkpoint directory. All jobs
are idempotent: rerunning after success or failure neither loses nor duplicates rows.
"""
