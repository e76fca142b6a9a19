"""End-to-end jobs: each takes a Spark session and a folder of crawl tables and returns a DataFrame."""
