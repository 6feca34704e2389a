"""Training-data operators for text corpora: filters, deduplication, mixing, packing and search."""
