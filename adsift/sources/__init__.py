"""Table loaders, text hand-off formats and paged ingestion."""
