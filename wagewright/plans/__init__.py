"""Multi-step batch jobs that read, transform and write postings."""
