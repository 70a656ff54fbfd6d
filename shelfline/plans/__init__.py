"""Multi-step jobs that read an archive and update warehouse tables."""
