"""ridelake: raw ride records to analysis-ready tables on Spark.

Trips are read from CSV files (each bound by its own header) and zones from
GeoJSON documents; invalid and duplicate trips are dropped, the rest typed to
a fixed schema with exact decimal amounts, enriched with pickup and dropoff
zone attributes through size-checked broadcast joins, and written as Parquet
partitioned by the chosen columns. Around that ingestion sit data-quality
reports, zone-dimension tools, trip analytics, streaming and incremental
ingestion, and a few learned models.
"""
