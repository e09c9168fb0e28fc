"""Typed readers for raw deliveries (Parquet tables and raw files) and the catalog."""
