"""Record and query data lineage: which jobs read and write which datasets."""
