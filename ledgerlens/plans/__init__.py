"""Multi-step jobs with side effects: ingest with quarantine, upserts, staging, snapshots."""
