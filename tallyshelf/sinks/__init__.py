"""Output tables with idempotent writes that are safe to retry after a rerun, restart or executor loss."""
