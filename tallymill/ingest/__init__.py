"""Ingestion of landed CSV files into raw tables: string columns plus source file and ingestion time."""
