"""End-to-end jobs: loading a network, running all checks, exporting findings."""
