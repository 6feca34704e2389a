"""DataFrame-to-DataFrame building blocks; each takes the column names it works on."""
