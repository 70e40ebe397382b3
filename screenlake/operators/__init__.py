"""DataFrame building blocks: current rows and last rows (``current``), histograms,
upsert merges (``upsert``), size-checked broadcasts (``joins``) and the small
per-group graph solvers (``graph``)."""
