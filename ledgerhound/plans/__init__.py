"""Query plan utilities that keep work distributed: skew handling, global ordering and lineage truncation."""
