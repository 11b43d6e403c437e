"""Multi-stage jobs that keep a warehouse up to date: the full reload and incremental merges."""
