"""End-to-end jobs: loading feeds and files, reclassifying the store, and publishing marts."""
