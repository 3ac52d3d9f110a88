"""Storage for results and intermediate data: paths, the shared scratch folder, Parquet tables."""
