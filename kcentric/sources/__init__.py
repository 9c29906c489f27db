"""Table loaders, text readers, feed validation and restartable ingestion."""
