"""Multi-step jobs that publish tables, files and models to a workspace."""
