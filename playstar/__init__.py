"""playstar: a Spark-native star-schema ETL and analytics engine for music-streaming activity.

The package loads raw JSON listening logs and song metadata into typed staging
tables, builds a star schema of song plays with user, song, artist and time
dimensions, and runs reports and analytics over it, all as Spark DataFrame jobs.
"""
