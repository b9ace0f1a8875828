"""DataFrame-to-DataFrame operators: ingest, staging, marts, images, reports and checks."""
